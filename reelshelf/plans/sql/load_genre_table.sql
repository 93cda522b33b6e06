-- The genre table.
SELECT genre_id AS id, genre_name AS name FROM genre_numbers
