-- Every distinct stamp as UTC wall clock, bigint day key, and formatted back.
WITH s AS (
  SELECT snapshot_datetime FROM raw_streams UNION SELECT snapshot_datetime FROM raw_games
)
SELECT snapshot_datetime,
       strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS snapshot_ts,
       CAST(substr(snapshot_datetime, 1, 8) AS BIGINT) AS snapshot_date,
       strftime(strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ'), '%Y%m%d_T%H%M%SZ') AS formatted
FROM s WHERE snapshot_datetime IS NOT NULL
