-- Per poll: distinct broadcasts, distinct streamers and total viewers of the
-- first-arrived observation of each broadcast.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
)
SELECT strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS snapshot_ts,
       count(DISTINCT id) AS live_streams,
       count(DISTINCT user_id) AS live_streamers,
       CAST(sum(viewer_count) AS BIGINT) AS total_viewers
FROM obs
GROUP BY snapshot_datetime
