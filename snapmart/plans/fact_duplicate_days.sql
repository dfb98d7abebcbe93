-- Per fact day: rows, distinct rows (all columns equal, nulls equal) and repeats.
WITH r AS (
  SELECT stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title,
         started_at, language, tags, is_mature, count(*) AS copies
  FROM streams_fct GROUP BY ALL
)
SELECT snapshot_date, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM r GROUP BY snapshot_date
