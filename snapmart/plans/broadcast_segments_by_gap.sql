-- Each broadcast split into runs of polls at most five hours apart.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
), t AS (
  SELECT id, snapshot_datetime, viewer_count,
         epoch(strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ')) AS s
  FROM obs
), g AS (
  SELECT *, CASE WHEN lag(s) OVER (PARTITION BY id ORDER BY snapshot_datetime) IS NULL
                   OR s - lag(s) OVER (PARTITION BY id ORDER BY snapshot_datetime) > 18000 THEN 1 ELSE 0 END AS new_segment
  FROM t
), n AS (
  SELECT *, sum(new_segment) OVER (PARTITION BY id ORDER BY snapshot_datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM g
)
SELECT id AS stream_id, CAST(segment AS INTEGER) AS segment,
       strptime(min(snapshot_datetime), '%Y%m%d_T%H%M%SZ') AS first_seen,
       strptime(max(snapshot_datetime), '%Y%m%d_T%H%M%SZ') AS last_seen,
       count(*) AS observations, max(viewer_count) AS peak_viewers
FROM n GROUP BY id, segment
