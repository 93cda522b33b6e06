-- The number of anime that started in each season.
SELECT season, count(*) AS anime_count
FROM title_rows
WHERE kind = 'anime' AND season IS NOT NULL
GROUP BY season
ORDER BY anime_count DESC, season
