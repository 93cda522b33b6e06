-- The ten manga with the highest score.
SELECT id AS manga_id, original_title, en_title, jp_title, mean
FROM titles
WHERE kind = 'manga' AND mean IS NOT NULL
ORDER BY mean DESC, id
LIMIT 10
