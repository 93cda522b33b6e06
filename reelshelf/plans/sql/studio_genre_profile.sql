-- Each studio's anime by genre.
SELECT studio_id, genre_name, count(*) AS anime_count, count(*) / any_value(made) AS share,
       sum(100 * mean)::DOUBLE / (100 * count(mean)) AS average_mean
FROM (SELECT kind, id, studio_id, count(*) OVER (PARTITION BY studio_id) AS made FROM title_studios)
JOIN title_genres USING (kind, id)
GROUP BY studio_id, genre_name
