-- Per UTC day: polls, filled and missing 4-hour slots, extra polls.
WITH s AS (
  SELECT DISTINCT snapshot_datetime FROM raw_streams WHERE snapshot_datetime IS NOT NULL
)
SELECT substr(snapshot_datetime, 1, 8) AS snapshot_date,
       count(*) AS polls,
       count(DISTINCT hour(strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ')) // 4) AS slots_filled,
       6 - count(DISTINCT hour(strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ')) // 4) AS slots_missing,
       count(*) - count(DISTINCT hour(strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ')) // 4) AS extra_polls
FROM s GROUP BY 1
