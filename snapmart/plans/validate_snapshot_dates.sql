-- Per raw table and file day: rows and rows whose stamp day is null or differs.
WITH f AS (
  SELECT 'raw_streams' AS table_name, source_file, snapshot_datetime FROM raw_streams
  UNION ALL
  SELECT 'raw_games', source_file, snapshot_datetime FROM raw_games
), d AS (
  SELECT table_name,
         NULLIF(regexp_extract(source_file, '(streams|games)_([0-9]{8})', 2), '') AS file_date,
         split_part(snapshot_datetime, '_', 1) AS stamp_date
  FROM f
)
SELECT table_name, file_date, count(*) AS row_count,
       count(*) FILTER (WHERE stamp_date IS NULL OR stamp_date IS DISTINCT FROM file_date) AS bad_rows,
       count(*) FILTER (WHERE stamp_date IS NULL OR stamp_date IS DISTINCT FROM file_date) = 0 AS ok
FROM d
GROUP BY ALL
