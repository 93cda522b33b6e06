-- Every studio of any stored row, under its smallest name.
SELECT studio.id AS studio_id, min(studio.name) AS studio_name,
       count(DISTINCT studio.name) AS name_count
FROM (SELECT unnest(studios) AS studio FROM anime_docs)
WHERE studio.id IS NOT NULL
GROUP BY studio.id
