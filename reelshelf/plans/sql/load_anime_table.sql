-- The anime table, flattened.
SELECT * EXCLUDE (kind, volumes, chapters) FROM title_rows WHERE kind = 'anime'
