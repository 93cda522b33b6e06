-- The number of anime of each studio.
SELECT studio_id, studio_name, count(id) AS anime_count
FROM studio_names LEFT JOIN title_studios USING (studio_id)
GROUP BY studio_id, studio_name
ORDER BY anime_count DESC, studio_id
