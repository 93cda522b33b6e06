-- How far each walk gets, and why it stops.
SELECT walk_id,
       CASE WHEN bool_or(reached AND items IS NULL) THEN 'failed'
            WHEN bool_or(reached AND is_last) THEN 'complete' ELSE 'waiting' END AS state,
       count(items) AS page_count, coalesce(sum(items), 0)::BIGINT AS item_count
FROM (SELECT DISTINCT walk_id FROM season_pages)
LEFT JOIN (SELECT walk_id, reached, item_count AS items, is_last FROM walk_pages WHERE reached)
USING (walk_id)
GROUP BY walk_id
