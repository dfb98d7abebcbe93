-- Days of every valid requested run: its range, or the day two days before execution.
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
)
SELECT run_id, process_date FROM run_days
