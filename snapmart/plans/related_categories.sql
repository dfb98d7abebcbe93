-- The ten categories sharing the largest part of their streamers with each category.
WITH members AS (SELECT DISTINCT game_id, user_id FROM raw_streams),
sizes AS (SELECT game_id, count(*) AS n FROM members GROUP BY game_id),
shared AS (
  SELECT a.game_id, b.game_id AS related_game_id, count(*) AS shared_streamers
  FROM members a JOIN members b ON a.user_id = b.user_id AND a.game_id <> b.game_id GROUP BY ALL
),
compared AS (
  SELECT s.*, a.n + b.n - shared_streamers AS either
  FROM shared s JOIN sizes a ON a.game_id = s.game_id JOIN sizes b ON b.game_id = s.related_game_id
)
SELECT game_id,
       CAST(row_number() OVER (PARTITION BY game_id
            ORDER BY CAST(shared_streamers AS HUGEINT) * 1000000000000000000 // either DESC, related_game_id) AS INT) AS rank,
       related_game_id, shared_streamers, shared_streamers / either AS similarity
FROM compared QUALIFY rank <= 10
