-- Per day and tag as written: broadcasts and observations whose tag list holds it.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
t AS (
  SELECT DISTINCT snapshot_date, id, snapshot_datetime, tag
  FROM (SELECT substr(snapshot_datetime, 1, 8) AS snapshot_date, id, snapshot_datetime, unnest(tags) AS tag FROM obs)
  WHERE tag IS NOT NULL
)
SELECT snapshot_date, tag, count(DISTINCT id) AS broadcasts, count(*) AS observations
FROM t
GROUP BY ALL
