-- Per day and streamer: polls live, broadcasts, peak and mean viewers.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
)
SELECT substr(snapshot_datetime, 1, 8) AS snapshot_date, user_id,
       count(DISTINCT snapshot_datetime) AS polls_live,
       count(DISTINCT id) AS streams,
       max(viewer_count) AS peak_viewers,
       avg(viewer_count) AS avg_viewers
FROM obs
GROUP BY ALL
