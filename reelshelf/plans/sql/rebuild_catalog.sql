-- The sizes of the ten tables and the six domains.
SELECT table_name AS object_name, rows_before AS row_count FROM table_sizes
UNION ALL
SELECT domain, count(value)
FROM (SELECT unnest(['nsfw', 'season', 'media_type', 'rating', 'status', 'source']) AS domain)
LEFT JOIN domain_values USING (domain)
GROUP BY domain
