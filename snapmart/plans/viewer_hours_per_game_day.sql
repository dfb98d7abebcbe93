-- Per day and category: viewers of each poll times the seconds until the next poll
-- (at most one 4-hour slot; one slot for the last poll), in hours.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
), polls AS (
  SELECT DISTINCT snapshot_datetime, epoch(strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ')) AS t
  FROM raw_streams WHERE snapshot_datetime IS NOT NULL
), intervals AS (
  SELECT snapshot_datetime,
         least(coalesce(lead(t) OVER (ORDER BY t) - t, 14400), 14400) AS interval_s
  FROM polls
)
SELECT substr(o.snapshot_datetime, 1, 8) AS snapshot_date, o.game_id,
       sum(o.viewer_count * i.interval_s) / 3600.0 AS hours_watched
FROM obs o JOIN intervals i USING (snapshot_datetime)
GROUP BY 1, 2
