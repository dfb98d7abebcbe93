-- Per poll, categories ranked by total concurrent viewers (ties by id), top ten.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
g AS (
  SELECT snapshot_datetime, game_id, CAST(sum(viewer_count) AS BIGINT) AS total_viewers, count(*) AS live_streams
  FROM obs GROUP BY ALL
)
SELECT snapshot_datetime, CAST(rnk AS INTEGER) AS rank, game_id, total_viewers, live_streams
FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_datetime ORDER BY total_viewers DESC, game_id ASC) AS rnk
  FROM g
)
WHERE rnk <= 10
