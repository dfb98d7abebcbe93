-- Streamers, viewers, largest share and Gini coefficient per category, by comparing all pairs of streamers.
WITH obs AS (
  SELECT * FROM raw_streams QUALIFY row_number() OVER (PARTITION BY id, snapshot_datetime ORDER BY _seq) = 1
),
audiences AS (SELECT game_id, user_id, CAST(sum(viewer_count) AS BIGINT) AS x FROM obs GROUP BY ALL),
totals AS (SELECT game_id, count(*) AS streamers, CAST(sum(x) AS BIGINT) AS total_viewers, max(x) AS top FROM audiences GROUP BY ALL),
pairs AS (
  SELECT a.game_id, sum(abs(a.x - b.x)) AS differences FROM audiences a JOIN audiences b ON a.game_id = b.game_id GROUP BY ALL
)
SELECT game_id, streamers, total_viewers, top / nullif(total_viewers, 0) AS top_share,
       differences / nullif(2 * streamers * total_viewers, 0) AS gini
FROM totals JOIN pairs USING (game_id)
