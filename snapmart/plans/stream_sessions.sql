-- Per broadcast: identity at its first poll, first and last poll, counts and peak.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
)
SELECT id AS stream_id,
       arg_min_null(user_id, snapshot_datetime) AS user_id,
       arg_min_null(started_at, snapshot_datetime) AS started_at,
       strptime(min(snapshot_datetime), '%Y%m%d_T%H%M%SZ') AS first_seen,
       strptime(max(snapshot_datetime), '%Y%m%d_T%H%M%SZ') AS last_seen,
       count(*) AS observations,
       max(viewer_count) AS peak_viewers,
       count(DISTINCT game_id) AS games
FROM obs
GROUP BY id
