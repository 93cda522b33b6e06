-- The percentage of anime with an adult genre, to two places in integer arithmetic.
SELECT ((20000 * count(*) FILTER (matches) + count(*)) // nullif(2 * count(*), 0) * 0.01)
           ::DECIMAL(5, 2) AS hentai_ecchi_percentage
FROM (SELECT id IN (SELECT id FROM title_genres JOIN adult_genres USING (genre_name)
                    WHERE kind = 'anime') AS matches
      FROM titles
      WHERE kind = 'anime')
