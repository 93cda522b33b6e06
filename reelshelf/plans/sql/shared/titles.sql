-- The first copy of each stored title.
SELECT *, title AS original_title, alternative_titles.en AS en_title,
       alternative_titles.ja AS jp_title
FROM stored_rows
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq) = 1
