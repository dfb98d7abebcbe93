-- Per day and category: audience totals, per-poll peak, and average over all
-- polls of the day.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
d AS (SELECT *, substr(snapshot_datetime, 1, 8) AS snapshot_date FROM obs),
polls AS (
  SELECT substr(snapshot_datetime, 1, 8) AS snapshot_date, count(DISTINCT snapshot_datetime) AS polls
  FROM raw_streams GROUP BY 1
),
peak AS (
  SELECT snapshot_date, game_id, max(v) AS peak_viewers
  FROM (SELECT snapshot_date, game_id, snapshot_datetime, sum(viewer_count) AS v FROM d GROUP BY ALL)
  GROUP BY ALL
)
SELECT d.snapshot_date, d.game_id,
       count(*) AS observations,
       count(DISTINCT d.id) AS streams,
       count(DISTINCT d.user_id) AS streamers,
       CAST(sum(d.viewer_count) AS BIGINT) AS total_viewers,
       CAST(any_value(peak.peak_viewers) AS BIGINT) AS peak_viewers,
       sum(d.viewer_count) / any_value(polls.polls) AS avg_viewers
FROM d
JOIN peak USING (snapshot_date, game_id)
JOIN polls USING (snapshot_date)
GROUP BY d.snapshot_date, d.game_id
