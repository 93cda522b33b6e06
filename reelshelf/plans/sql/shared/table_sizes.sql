-- The rows of each catalog table, before and after the titles with a tombstone are deleted.
SELECT table_name, count(present) AS rows_before,
       count(present) FILTER (dead.id IS NULL) AS rows_after
FROM (SELECT unnest(['anime', 'manga', 'genre', 'studio', 'statistics', 'anime_genre',
                     'manga_genre', 'anime_studio', 'anime_statistics',
                     'manga_statistics']) AS table_name)
LEFT JOIN (
    SELECT *, true AS present
    FROM (SELECT unnest([kind, kind || '_statistics']) AS table_name, kind, id FROM titles
          UNION ALL SELECT kind || '_genre', kind, id FROM title_genres
          UNION ALL SELECT 'anime_studio', kind, id FROM title_studios
          UNION ALL SELECT 'statistics', NULL, NULL FROM titles
          UNION ALL SELECT 'genre', NULL, NULL FROM genre_numbers
          UNION ALL SELECT 'studio', NULL, NULL FROM studio_names)
) owned USING (table_name)
LEFT JOIN (SELECT DISTINCT * FROM dead_ids) dead ON dead.kind = owned.kind AND dead.id = owned.id
GROUP BY table_name
