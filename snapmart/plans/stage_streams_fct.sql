-- One staged fact row per broadcast and poll of the span, text columns unchanged.
WITH obs AS (
  SELECT *, split_part(snapshot_datetime, '_', 1) AS snapshot_date FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
staged_fct AS (
  SELECT id AS stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title,
         started_at, language, tags, is_mature
  FROM obs WHERE snapshot_date BETWEEN '20260201' AND '20260302'
)
SELECT * FROM staged_fct
