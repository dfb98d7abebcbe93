-- All versions of every streamer: the stored row, then each staged day that changes a name.
WITH obs AS (
  SELECT *, split_part(snapshot_datetime, '_', 1) AS snapshot_date FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
days AS (
  SELECT user_id, user_login, user_name, snapshot_date AS valid_from, 1 AS staged FROM obs
  WHERE snapshot_date BETWEEN '20260201' AND '20260302'
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY snapshot_datetime DESC, _seq) = 1
  UNION ALL
  SELECT user_id, user_login, user_name, last_updated_date, 0 FROM streamers_dim
),
states AS (
  SELECT user_id, staged, valid_from,
         last_value(user_login IGNORE NULLS) OVER w AS user_login, last_value(user_name IGNORE NULLS) OVER w AS user_name
  FROM days WINDOW w AS (PARTITION BY user_id ORDER BY staged, valid_from ROWS UNBOUNDED PRECEDING)
),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY user_id ORDER BY staged, valid_from)
  QUALIFY row_number() OVER w = 1
       OR lag(user_login) OVER w IS DISTINCT FROM user_login OR lag(user_name) OVER w IS DISTINCT FROM user_name
)
SELECT user_id, CAST(row_number() OVER w AS INT) AS version, user_login, user_name, valid_from, lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY staged, valid_from)
