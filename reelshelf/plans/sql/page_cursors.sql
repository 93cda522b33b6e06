-- The cursor of each good page.
SELECT seq, walk_id, page_no, item_count, next_url,
       try_cast(regexp_extract(next_url, 'offset=(\d*)', 1) AS INTEGER) AS next_offset
FROM parsed_pages
WHERE item_count IS NOT NULL
