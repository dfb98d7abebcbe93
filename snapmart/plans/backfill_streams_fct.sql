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
