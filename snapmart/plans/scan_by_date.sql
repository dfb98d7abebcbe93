-- Raw stream rows of 20260205, 20260214 and 20260227 with their day text.
SELECT *, split_part(snapshot_datetime, '_', 1) AS snapshot_date FROM raw_streams
WHERE split_part(snapshot_datetime, '_', 1) IN ('20260205', '20260214', '20260227')
