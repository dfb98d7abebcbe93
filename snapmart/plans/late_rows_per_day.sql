-- Per raw table and stamp day: rows, rows landed after 00:00 UTC two days later, and their share.
WITH r AS (
  SELECT 'raw_streams' AS table_name, snapshot_datetime, landed_at FROM raw_streams
  UNION ALL
  SELECT 'raw_games', snapshot_datetime, landed_at FROM raw_games
), d AS (
  SELECT table_name, substr(snapshot_datetime, 1, 8) AS snapshot_date,
         epoch_us(landed_at) > epoch_us(CAST(strptime(substr(snapshot_datetime, 1, 8), '%Y%m%d') AS TIMESTAMP) + INTERVAL 2 DAY) AS late
  FROM r
)
SELECT table_name, snapshot_date, count(*) AS row_count, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM d GROUP BY table_name, snapshot_date
