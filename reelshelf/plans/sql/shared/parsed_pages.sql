-- Each fetched listing page once. Only a good page has an item count.
SELECT *,
       CASE WHEN json_type(doc, '$.data') = 'ARRAY'
            THEN json_array_length(doc, '$.data')::INTEGER END AS item_count,
       CASE WHEN json_type(doc, '$.paging.next') = 'VARCHAR'
            THEN nullif(doc ->> '$.paging.next', '') END AS next_url,
       coalesce(doc -> '$.paging.next', 'null')::VARCHAR IN ('null', '""', '[]', '{}') AS is_last
FROM (SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body::JSON END AS doc
      FROM (SELECT DISTINCT * FROM season_pages))
