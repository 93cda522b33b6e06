-- The first hits by kind and genre.
SELECT kind, genre_name, count(*) AS title_count
FROM (SELECT kind, unnest(genre_names) AS genre_name FROM first_hits)
GROUP BY kind, genre_name
