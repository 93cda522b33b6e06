-- The ten anime with the longest title in any variant.
SELECT id AS anime_id, longest AS title, title_version, max_length
FROM longest_variants
WHERE kind = 'anime'
ORDER BY max_length DESC NULLS LAST, id
LIMIT 10
