-- Per day of the span and category, the whole latest row.
WITH staged_games AS (
  SELECT id AS game_id, name, box_art_url, split_part(snapshot_datetime, '_', 1) AS snapshot_date
  FROM raw_games
  WHERE split_part(snapshot_datetime, '_', 1) BETWEEN '20260201' AND '20260302'
  QUALIFY row_number() OVER (PARTITION BY split_part(snapshot_datetime, '_', 1), id
                             ORDER BY snapshot_datetime DESC, _seq) = 1
)
SELECT * FROM staged_games
