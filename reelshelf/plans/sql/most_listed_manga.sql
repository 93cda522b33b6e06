-- The ten manga on most lists, those without a count first.
SELECT id AS manga_id, original_title, en_title, jp_title, num_list_users AS users_listed
FROM titles
WHERE kind = 'manga'
ORDER BY users_listed DESC NULLS FIRST, id
LIMIT 10
