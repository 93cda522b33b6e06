-- The studio table.
SELECT studio_id AS id, studio_name AS name, name_count FROM studio_names
