-- The bad pages that a walk gets as far as looking at.
SELECT walk_id, page_no::BIGINT AS page_no, status_code
FROM walk_pages
WHERE reached AND item_count IS NULL
