-- The number of manga in each genre.
SELECT genre_id, genre_name, count(*) AS manga_count
FROM title_genres JOIN genre_numbers USING (genre_name)
WHERE kind = 'manga'
GROUP BY genre_id, genre_name
ORDER BY manga_count DESC, genre_id
