-- Every distinct start text with its wall clock as written (zone suffix ignored).
SELECT started_at,
       CAST(regexp_replace(NULLIF(started_at, ''), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS started_ts
FROM (SELECT DISTINCT started_at FROM raw_streams)
