-- The manga table, flattened.
SELECT * EXCLUDE (kind, rating, episodes) FROM title_rows WHERE kind = 'manga'
