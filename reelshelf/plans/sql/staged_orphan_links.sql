-- The links of staged titles, once for each parent that isn't stored.
WITH links AS (
    SELECT kind, id, 'genre' AS linked, unnest(genres).name AS linked_key FROM staged_titles
    UNION SELECT kind, id, 'studio', unnest(studios).id::VARCHAR FROM staged_titles
)
SELECT kind || '_' || linked AS bridge, id AS title_id, linked_key, missing_parent
FROM (SELECT *, kind AS missing_parent FROM links ANTI JOIN stored_rows USING (kind, id)
      UNION ALL
      SELECT *, linked
      FROM links
      ANTI JOIN (SELECT 'genre' AS linked, genre_name AS linked_key FROM genre_numbers
                 UNION ALL SELECT 'studio', studio_id::VARCHAR FROM studio_names)
      USING (linked, linked_key))
WHERE linked_key IS NOT NULL
