-- Per stamp day: rows, distinct (id, stamp) pairs, repeats, and pairs whose
-- rows disagree on viewer count (null is a value of its own).
WITH p AS (
  SELECT split_part(snapshot_datetime, '_', 1) AS snapshot_date, id, snapshot_datetime,
         count(*) AS n,
         count(DISTINCT viewer_count) + max(CASE WHEN viewer_count IS NULL THEN 1 ELSE 0 END) AS values_seen
  FROM raw_streams GROUP BY ALL
)
SELECT snapshot_date, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS pairs,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE values_seen > 1) AS conflicting_pairs
FROM p GROUP BY 1
