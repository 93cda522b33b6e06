-- The studio bridge.
SELECT id AS anime_id, studio_id FROM title_studios
