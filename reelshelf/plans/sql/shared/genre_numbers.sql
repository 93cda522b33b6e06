-- Every genre name of any stored row, numbered.
SELECT row_number() OVER (ORDER BY genre_name)::INTEGER AS genre_id, genre_name
FROM (SELECT DISTINCT unnest(genres).name AS genre_name FROM stored_rows)
WHERE genre_name IS NOT NULL
