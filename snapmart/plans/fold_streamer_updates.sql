-- Net streamer update of the span: latest non-null value per column.
WITH obs AS (
  SELECT *, split_part(snapshot_datetime, '_', 1) AS snapshot_date FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
staged_streamers AS (
  SELECT user_id, user_login, user_name, snapshot_date
  FROM obs
  WHERE snapshot_date BETWEEN '20260201' AND '20260302'
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY snapshot_datetime DESC, _seq) = 1
),
upd AS (
  SELECT user_id, arg_max(user_login, snapshot_date) FILTER (WHERE user_login IS NOT NULL) AS user_login,
         arg_max(user_name, snapshot_date) FILTER (WHERE user_name IS NOT NULL) AS user_name,
         max(snapshot_date) AS last_updated_date
  FROM staged_streamers GROUP BY user_id
)
SELECT * FROM upd
