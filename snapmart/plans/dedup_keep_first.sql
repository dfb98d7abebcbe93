-- One row per (id, stamp): the lowest _seq, all raw columns unchanged.
SELECT id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count, started_at,
       language, thumbnail_url, tags, is_mature, snapshot_datetime, _seq, source_file, landed_at
FROM raw_streams
QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
