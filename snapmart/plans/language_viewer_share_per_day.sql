-- Per day and language: viewers and their share of the day's total.
WITH obs AS (
  SELECT * FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
l AS (
  SELECT substr(snapshot_datetime, 1, 8) AS snapshot_date, language, CAST(sum(viewer_count) AS BIGINT) AS viewers
  FROM obs GROUP BY ALL
)
SELECT snapshot_date, language, viewers,
       CASE WHEN sum(viewers) OVER (PARTITION BY snapshot_date) <> 0
            THEN viewers / sum(viewers) OVER (PARTITION BY snapshot_date) END AS share
FROM l
