-- Polls at which a broadcast is seen under another category than at its previous poll.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
), l AS (
  SELECT id, user_id, snapshot_datetime, game_id,
         lag(game_id) OVER (PARTITION BY id ORDER BY snapshot_datetime) AS previous_game_id
  FROM obs
)
SELECT id AS stream_id, user_id, snapshot_datetime, previous_game_id, game_id AS new_game_id
FROM l
WHERE previous_game_id IS NOT NULL AND previous_game_id IS DISTINCT FROM game_id
