-- Days a streamer's staged display name differs from its previous non-null name.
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
n AS (
  SELECT user_id, snapshot_date, user_name AS new_name,
         lag(user_name) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS previous_name
  FROM staged_streamers WHERE user_name IS NOT NULL
)
SELECT user_id, snapshot_date, previous_name, new_name FROM n
WHERE previous_name IS NOT NULL AND previous_name <> new_name
