-- The titles that each two genres share, and the lift over chance.
WITH listed AS (
    SELECT kind, id, genre_name, count(*) OVER (PARTITION BY kind, genre_name) AS size
    FROM title_genres
)
SELECT kind, a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS title_count,
       count(*) * any_value(total) / any_value(a.size * b.size) AS lift
FROM listed a
JOIN listed b USING (kind, id)
JOIN (SELECT kind, count(*) AS total FROM titles GROUP BY kind) USING (kind)
WHERE a.genre_name < b.genre_name
GROUP BY kind, genre_a, genre_b
