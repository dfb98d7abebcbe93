-- Every fact after the backfill with the highest version of its streamer that had begun by its day.
WITH history AS (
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
),
facts AS (
-- streams_fct with the retyped staged rows of the span appended.
WITH obs AS (
  SELECT *, split_part(snapshot_datetime, '_', 1) AS snapshot_date FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
staged_fct AS (
  SELECT id AS stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title,
         started_at, language, tags, is_mature
  FROM obs WHERE snapshot_date BETWEEN '20260201' AND '20260302'
)
SELECT stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title, started_at, language, tags, is_mature FROM streams_fct
UNION ALL
SELECT stream_id, user_id, game_id, CAST(snapshot_date AS BIGINT) AS snapshot_date,
       strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS snapshot_datetime, viewer_count, title,
       CAST(regexp_replace(NULLIF(started_at, ''), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS started_at,
       language, tags, is_mature
FROM staged_fct
),
numbered AS (SELECT *, row_number() OVER () AS fact_row FROM facts)
SELECT f.stream_id, f.snapshot_datetime, f.snapshot_date, f.user_id, h.version, h.user_login, h.user_name, f.viewer_count
FROM numbered f LEFT JOIN history h ON h.user_id = f.user_id AND CAST(h.valid_from AS BIGINT) <= f.snapshot_date
QUALIFY row_number() OVER (PARTITION BY fact_row ORDER BY h.version DESC NULLS LAST) = 1
