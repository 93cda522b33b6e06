-- The number of anime in each genre.
SELECT genre_id, genre_name, count(*) AS anime_count
FROM title_genres JOIN genre_numbers USING (genre_name)
WHERE kind = 'anime'
GROUP BY genre_id, genre_name
ORDER BY anime_count DESC, genre_id
