-- The ten anime with the most days from start to end.
SELECT id AS anime_id, original_title, en_title, jp_title, start_date, end_date,
       date_diff('day', start_date, end_date) / 365.25 AS duration_years
FROM title_rows
WHERE kind = 'anime' AND duration_years IS NOT NULL
ORDER BY duration_years DESC, id
LIMIT 10
