-- Streamer keys repeated across the staged days 20260214 and 20260215 taken together.
WITH obs AS (
  SELECT *, split_part(snapshot_datetime, '_', 1) AS snapshot_date FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
staged_streamers AS (
  SELECT user_id, user_login, user_name, snapshot_date
  FROM obs
  WHERE snapshot_date IN ('20260214', '20260215')
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY snapshot_datetime DESC, _seq) = 1
)
SELECT user_id, count(*) AS occurrences FROM staged_streamers GROUP BY user_id HAVING count(*) > 1
