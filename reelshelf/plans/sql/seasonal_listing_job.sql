-- The entries of the pages that each walk takes. Items are equal as JSON values, not as text.
SELECT * EXCLUDE (seq) FROM page_entries WHERE seq IN (SELECT seq FROM walk_pages WHERE reached)
