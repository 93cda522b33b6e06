-- The ten anime that most users have completed.
SELECT id AS anime_id, original_title, en_title, jp_title,
       completed, watching, on_hold, dropped, plan_to_watch
FROM counted_titles
WHERE kind = 'anime'
ORDER BY completed DESC NULLS LAST, id
LIMIT 10
