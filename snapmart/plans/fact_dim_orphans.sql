-- Fact keys after a full backfill that their backfilled dimension lacks.
WITH obs AS (
  SELECT *, split_part(snapshot_datetime, '_', 1) AS snapshot_date FROM raw_streams
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
staged_fct AS (
  SELECT id AS stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title,
         started_at, language, tags, is_mature
  FROM obs WHERE snapshot_date BETWEEN '20260201' AND '20260302'
),
fact AS (SELECT stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title, started_at, language, tags, is_mature FROM streams_fct UNION ALL SELECT stream_id, user_id, game_id, CAST(snapshot_date AS BIGINT) AS snapshot_date,
       strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS snapshot_datetime, viewer_count, title,
       CAST(regexp_replace(NULLIF(started_at, ''), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS started_at,
       language, tags, is_mature
FROM staged_fct),
staged_games AS (
  SELECT id AS game_id, name, box_art_url, split_part(snapshot_datetime, '_', 1) AS snapshot_date
  FROM raw_games
  WHERE split_part(snapshot_datetime, '_', 1) BETWEEN '20260201' AND '20260302'
  QUALIFY row_number() OVER (PARTITION BY split_part(snapshot_datetime, '_', 1), id
                             ORDER BY snapshot_datetime DESC, _seq) = 1
),
gupd AS (
  SELECT game_id, arg_max(name, snapshot_date) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(box_art_url, snapshot_date) FILTER (WHERE box_art_url IS NOT NULL) AS box_art_url,
         max(snapshot_date) AS last_updated_date
  FROM staged_games GROUP BY game_id
),
gdim AS (
SELECT COALESCE(u.game_id, d.game_id) AS game_id,
       COALESCE(u.name, d.name) AS name,
       COALESCE(u.box_art_url, d.box_art_url) AS box_art_url,
       COALESCE(u.last_updated_date, d.last_updated_date) AS last_updated_date
FROM games_dim d FULL OUTER JOIN gupd u ON d.game_id = u.game_id
),
staged_streamers AS (
  SELECT user_id, user_login, user_name, snapshot_date
  FROM obs
  WHERE snapshot_date BETWEEN '20260201' AND '20260302'
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY snapshot_datetime DESC, _seq) = 1
),
supd AS (
  SELECT user_id, arg_max(user_login, snapshot_date) FILTER (WHERE user_login IS NOT NULL) AS user_login,
         arg_max(user_name, snapshot_date) FILTER (WHERE user_name IS NOT NULL) AS user_name,
         max(snapshot_date) AS last_updated_date
  FROM staged_streamers GROUP BY user_id
),
sdim AS (
SELECT COALESCE(u.user_id, d.user_id) AS user_id,
       COALESCE(u.user_login, d.user_login) AS user_login,
       COALESCE(u.user_name, d.user_name) AS user_name,
       COALESCE(u.last_updated_date, d.last_updated_date) AS last_updated_date
FROM streamers_dim d FULL OUTER JOIN supd u ON d.user_id = u.user_id
)
SELECT 'streamers_dim' AS dimension, user_id AS key, count(*) AS fact_rows FROM fact
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM sdim WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'games_dim', game_id, count(*) FROM fact
WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM gdim WHERE game_id IS NOT NULL) GROUP BY game_id
