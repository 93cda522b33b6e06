-- The first fetch of each page, and whether its walk gets as far as looking at it.
SELECT *, page_no = count(*) FILTER (item_count IS NOT NULL AND NOT is_last) OVER (
              PARTITION BY walk_id ORDER BY page_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
FROM (SELECT * FROM parsed_pages
      WHERE page_no >= 0
      QUALIFY row_number() OVER (PARTITION BY walk_id, page_no ORDER BY seq) = 1)
