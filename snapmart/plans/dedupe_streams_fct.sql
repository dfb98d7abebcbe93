-- One copy of every exactly repeated streams_fct row.
SELECT DISTINCT stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title, started_at, language, tags, is_mature FROM streams_fct
