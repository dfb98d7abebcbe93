-- Backfilled games_dim with day 20260203 upserted where stored rows are not newer.
WITH staged_games AS (
  SELECT id AS game_id, name, box_art_url, split_part(snapshot_datetime, '_', 1) AS snapshot_date
  FROM raw_games
  WHERE split_part(snapshot_datetime, '_', 1) BETWEEN '20260201' AND '20260302'
  QUALIFY row_number() OVER (PARTITION BY split_part(snapshot_datetime, '_', 1), id
                             ORDER BY snapshot_datetime DESC, _seq) = 1
),
upd AS (
  SELECT game_id, arg_max(name, snapshot_date) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(box_art_url, snapshot_date) FILTER (WHERE box_art_url IS NOT NULL) AS box_art_url,
         max(snapshot_date) AS last_updated_date
  FROM staged_games GROUP BY game_id
),
backfilled AS (
SELECT COALESCE(u.game_id, d.game_id) AS game_id,
       COALESCE(u.name, d.name) AS name,
       COALESCE(u.box_art_url, d.box_art_url) AS box_art_url,
       COALESCE(u.last_updated_date, d.last_updated_date) AS last_updated_date
FROM games_dim d FULL OUTER JOIN upd u ON d.game_id = u.game_id
),
replay AS (
  SELECT game_id, name, box_art_url, snapshot_date AS last_updated_date FROM staged_games WHERE snapshot_date = '20260203'
)
SELECT COALESCE(d.game_id, u.game_id) AS game_id,
       CASE WHEN u.game_id IS NOT NULL AND (d.last_updated_date IS NULL OR d.last_updated_date <= u.last_updated_date)
            THEN COALESCE(u.name, d.name) ELSE d.name END AS name,
       CASE WHEN u.game_id IS NOT NULL AND (d.last_updated_date IS NULL OR d.last_updated_date <= u.last_updated_date)
            THEN COALESCE(u.box_art_url, d.box_art_url) ELSE d.box_art_url END AS box_art_url,
       CASE WHEN u.game_id IS NOT NULL AND (d.last_updated_date IS NULL OR d.last_updated_date <= u.last_updated_date)
            THEN u.last_updated_date ELSE d.last_updated_date END AS last_updated_date
FROM backfilled d FULL OUTER JOIN replay u ON d.game_id = u.game_id
