-- The ten manga with the longest title in any variant.
SELECT id AS manga_id, longest AS title, title_version, max_length
FROM longest_variants
WHERE kind = 'manga'
ORDER BY max_length DESC NULLS LAST, id
LIMIT 10
