-- Per first-live day of a streamer (cohort) and later day: cohort streamers live that day.
WITH live AS (
  SELECT DISTINCT user_id, substr(snapshot_datetime, 1, 8) AS snapshot_date
  FROM raw_streams WHERE user_id IS NOT NULL AND snapshot_datetime IS NOT NULL
), first AS (
  SELECT user_id, min(snapshot_date) AS cohort_date FROM live GROUP BY user_id
)
SELECT f.cohort_date,
       CAST(date_diff('day', strptime(f.cohort_date, '%Y%m%d'), strptime(l.snapshot_date, '%Y%m%d')) AS INTEGER) AS day_offset,
       l.snapshot_date, count(*) AS streamers_live
FROM live l JOIN first f USING (user_id)
GROUP BY f.cohort_date, l.snapshot_date
