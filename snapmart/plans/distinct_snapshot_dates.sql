-- Per raw table and stamp day (text before the first underscore): polls and rows.
SELECT 'raw_streams' AS table_name, split_part(snapshot_datetime, '_', 1) AS snapshot_date,
       count(DISTINCT snapshot_datetime) AS snapshots, count(*) AS row_count
FROM raw_streams GROUP BY 2
UNION ALL
SELECT 'raw_games', split_part(snapshot_datetime, '_', 1),
       count(DISTINCT snapshot_datetime), count(*)
FROM raw_games GROUP BY 2
