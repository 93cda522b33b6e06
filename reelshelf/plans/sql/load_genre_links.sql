-- Both genre bridges.
SELECT kind, id AS title_id, genre_id FROM title_genres JOIN genre_numbers USING (genre_name)
