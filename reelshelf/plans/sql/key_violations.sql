-- The keys that repeat or lack their studio id when all rows are loaded as they stand.
WITH studio_entries AS (
    SELECT id AS title_id, studio.id AS studio_id, studio.name
    FROM (SELECT id, unnest(studios) AS studio FROM anime_docs)
    WHERE studio IS NOT NULL
)
SELECT table_name, title_id, studio_id, genre_name, count(*) AS records
FROM (SELECT kind AS table_name, id AS title_id FROM stored_rows
      UNION ALL BY NAME
      SELECT * FROM (SELECT kind || '_genre' AS table_name, id AS title_id,
                            unnest(genres).name AS genre_name
                     FROM stored_rows)
      WHERE genre_name IS NOT NULL
      UNION ALL BY NAME
      SELECT 'anime_studio' AS table_name, title_id, studio_id FROM studio_entries
      UNION ALL BY NAME
      SELECT 'studio' AS table_name, studio_id FROM studio_entries GROUP BY studio_id, name)
GROUP BY ALL
HAVING count(*) > 1 OR (table_name LIKE '%studio' AND studio_id IS NULL)
