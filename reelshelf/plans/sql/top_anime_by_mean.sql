-- The ten anime with the highest score.
SELECT id AS anime_id, original_title, en_title, jp_title, mean
FROM titles
WHERE kind = 'anime' AND mean IS NOT NULL
ORDER BY mean DESC, id
LIMIT 10
