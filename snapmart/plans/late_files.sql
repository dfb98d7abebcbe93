-- Raw files landed after 00:00 UTC two days after their stamp day, with whole hours late.
WITH f AS (
  SELECT 'raw_streams' AS table_name, source_file, min(snapshot_datetime) AS snapshot_datetime, max(landed_at) AS landed_at
  FROM raw_streams GROUP BY source_file
  UNION ALL
  SELECT 'raw_games', source_file, min(snapshot_datetime), max(landed_at)
  FROM raw_games GROUP BY source_file
), l AS (
  SELECT *, epoch_us(landed_at)
            - epoch_us(CAST(strptime(substr(snapshot_datetime, 1, 8), '%Y%m%d') AS TIMESTAMP) + INTERVAL 2 DAY) AS late_us
  FROM f
)
SELECT table_name, source_file, substr(snapshot_datetime, 1, 8) AS snapshot_date, landed_at,
       CAST(floor(late_us / 3600000000) AS BIGINT) AS hours_late
FROM l WHERE late_us > 0
