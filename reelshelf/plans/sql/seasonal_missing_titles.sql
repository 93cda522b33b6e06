-- The listed anime that are neither stored nor staged.
SELECT anime_id, count(DISTINCT walk_id) AS walks, min(year) AS first_year, min(title) AS title,
       count(standing) > 0 AS tombstoned
FROM page_entries LEFT JOIN known_ids ON kind = 'anime' AND id = anime_id
WHERE anime_id IS NOT NULL AND coalesce(standing, 'dead') = 'dead'
GROUP BY anime_id
