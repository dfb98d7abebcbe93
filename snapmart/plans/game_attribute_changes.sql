-- Days a category's staged name or box art differs from its previous non-null value.
WITH staged_games AS (
  SELECT id AS game_id, name, box_art_url, split_part(snapshot_datetime, '_', 1) AS snapshot_date
  FROM raw_games
  WHERE split_part(snapshot_datetime, '_', 1) BETWEEN '20260201' AND '20260302'
  QUALIFY row_number() OVER (PARTITION BY split_part(snapshot_datetime, '_', 1), id
                             ORDER BY snapshot_datetime DESC, _seq) = 1
),
v AS (
  SELECT game_id, snapshot_date, 'name' AS column_name, name AS value FROM staged_games WHERE name IS NOT NULL
  UNION ALL
  SELECT game_id, snapshot_date, 'box_art_url', box_art_url FROM staged_games WHERE box_art_url IS NOT NULL
), c AS (
  SELECT *, lag(value) OVER (PARTITION BY game_id, column_name ORDER BY snapshot_date) AS previous_value FROM v
)
SELECT game_id, snapshot_date, column_name, previous_value, value AS new_value FROM c
WHERE previous_value IS NOT NULL AND previous_value <> value
