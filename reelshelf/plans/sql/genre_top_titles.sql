-- The ten best-scored titles of each kind and genre.
SELECT kind, genre_name,
       row_number() OVER (PARTITION BY kind, genre_name ORDER BY mean DESC, id)::INTEGER
           AS position,
       id, title, mean
FROM title_genres
WHERE mean IS NOT NULL
QUALIFY position <= 10
