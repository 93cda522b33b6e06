-- The values of the six enumerated types.
SELECT DISTINCT domain, value
FROM (SELECT media_type, rating, status, source FROM stored_rows)
UNPIVOT (value FOR domain IN (media_type, rating, status, source))
WHERE value <> ''
UNION ALL SELECT 'nsfw', unnest(['white', 'gray', 'black'])
UNION ALL SELECT 'season', unnest(['winter', 'spring', 'summer', 'fall'])
