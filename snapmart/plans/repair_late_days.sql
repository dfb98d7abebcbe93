-- The scheduled replay with every late day replaced by its complete restaged rows.
WITH runs AS (
  SELECT run_id, run_type, start_date, end_date,
         CASE WHEN run_type = 'scheduled' THEN logical_date + INTERVAL 1 DAY ELSE logical_date END AS executed_at,
         CASE WHEN regexp_full_match(start_date, '([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])')
              THEN try_strptime(regexp_replace(start_date, '^([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])$', '\1-\2-\3'), '%Y-%m-%d') END AS lo,
         CASE WHEN regexp_full_match(end_date, '([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])')
              THEN try_strptime(regexp_replace(end_date, '^([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])$', '\1-\2-\3'), '%Y-%m-%d') END AS hi
  FROM transform_runs
), resolved AS (
  SELECT run_id, run_type, executed_at,
         CASE WHEN start_date IS NULL OR end_date IS NULL
              THEN CAST(CAST(timezone('UTC', executed_at) AS DATE) - INTERVAL 2 DAY AS DATE) ELSE CAST(lo AS DATE) END AS first_day,
         CASE WHEN start_date IS NULL OR end_date IS NULL
              THEN CAST(CAST(timezone('UTC', executed_at) AS DATE) - INTERVAL 2 DAY AS DATE) ELSE CAST(hi AS DATE) END AS last_day
  FROM runs
  WHERE start_date IS NULL OR end_date IS NULL OR (lo IS NOT NULL AND hi IS NOT NULL AND hi >= lo)
), run_days AS (
  SELECT run_id, run_type, executed_at, strftime(d, '%Y%m%d') AS process_date
  FROM resolved, LATERAL (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d)
),
sched AS (SELECT run_id, executed_at, process_date FROM run_days WHERE run_type = 'scheduled'),
vis_s AS (
  SELECT r.* FROM raw_streams r JOIN sched s ON split_part(r.snapshot_datetime, '_', 1) = s.process_date
  WHERE r.landed_at <= s.executed_at
),
vis_g AS (
  SELECT r.* FROM raw_games r JOIN sched s ON split_part(r.snapshot_datetime, '_', 1) = s.process_date
  WHERE r.landed_at <= s.executed_at
),
ok AS (
  SELECT DISTINCT split_part(snapshot_datetime, '_', 1) AS d FROM vis_s
  INTERSECT SELECT DISTINCT split_part(snapshot_datetime, '_', 1) FROM vis_g
),
vobs AS (
  SELECT *, split_part(snapshot_datetime, '_', 1) AS snapshot_date FROM vis_s
  WHERE split_part(snapshot_datetime, '_', 1) IN (SELECT d FROM ok)
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
staged_fct AS (
  SELECT id AS stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title,
         started_at, language, tags, is_mature FROM vobs
),
replayed AS (SELECT stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title, started_at, language, tags, is_mature FROM streams_fct UNION ALL SELECT stream_id, user_id, game_id, CAST(snapshot_date AS BIGINT) AS snapshot_date,
       strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS snapshot_datetime, viewer_count, title,
       CAST(regexp_replace(NULLIF(started_at, ''), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS started_at,
       language, tags, is_mature
FROM staged_fct),
late AS (
  SELECT DISTINCT substr(snapshot_datetime, 1, 8) AS d FROM (
    SELECT source_file, min(snapshot_datetime) AS snapshot_datetime, max(landed_at) AS landed_at FROM raw_streams GROUP BY source_file
    UNION ALL
    SELECT source_file, min(snapshot_datetime), max(landed_at) FROM raw_games GROUP BY source_file
  )
  WHERE epoch_us(landed_at) > epoch_us(CAST(strptime(substr(snapshot_datetime, 1, 8), '%Y%m%d') AS TIMESTAMP) + INTERVAL 2 DAY)
),
full_obs AS (
  SELECT *, split_part(snapshot_datetime, '_', 1) AS snapshot_date FROM raw_streams
  WHERE split_part(snapshot_datetime, '_', 1) IN (SELECT d FROM late)
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
repaired AS (
  SELECT id AS stream_id, user_id, game_id, CAST(snapshot_date AS BIGINT) AS snapshot_date,
         strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS snapshot_datetime, viewer_count, title,
         CAST(regexp_replace(NULLIF(started_at, ''), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS started_at,
         language, tags, is_mature
  FROM full_obs
)
SELECT * FROM replayed WHERE CAST(snapshot_date AS VARCHAR) NOT IN (SELECT d FROM late)
UNION ALL
SELECT * FROM repaired
