-- Requests with both bounds given whose bounds are not strict yyyyMMdd days or are reversed.
WITH b AS (
  SELECT run_id, start_date, end_date,
         CASE WHEN regexp_full_match(start_date, '([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])')
              THEN try_strptime(regexp_replace(start_date, '^([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])$', '\1-\2-\3'), '%Y-%m-%d') END AS lo,
         CASE WHEN regexp_full_match(end_date, '([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])')
              THEN try_strptime(regexp_replace(end_date, '^([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])$', '\1-\2-\3'), '%Y-%m-%d') END AS hi
  FROM transform_runs
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL
)
SELECT run_id, start_date, end_date,
       CASE WHEN lo IS NULL THEN 'start_date is not yyyyMMdd: ' || start_date
            WHEN hi IS NULL THEN 'end_date is not yyyyMMdd: ' || end_date
            ELSE 'end_date is before start_date' END AS reason
FROM b
WHERE lo IS NULL OR hi IS NULL OR hi < lo
