-- Genre and statistics numbers, with those of added titles after the existing ones.
WITH added_titles AS (SELECT * FROM staged_titles ANTI JOIN stored_rows USING (kind, id)),
names AS (
    SELECT genre_name, false AS added FROM genre_numbers
    UNION
    SELECT genre_name, true
    FROM (SELECT unnest(genres).name AS genre_name FROM added_titles)
    ANTI JOIN genre_numbers USING (genre_name)
    WHERE genre_name IS NOT NULL
)
SELECT 'genre' AS entity, genre_name AS natural_key,
       row_number() OVER (ORDER BY added, genre_name) AS assigned_id, added
FROM names
UNION ALL
SELECT kind, id::VARCHAR, row_number() OVER (ORDER BY added, kind, id), added
FROM (SELECT kind, id, false AS added FROM titles UNION ALL SELECT kind, id, true FROM added_titles)
