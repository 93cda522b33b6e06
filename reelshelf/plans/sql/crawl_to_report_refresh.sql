-- The genres of the winners among stored, staged and fetched documents.
WITH winners AS (
    SELECT kind, origin, mean, list_distinct([genre.name FOR genre IN genres]) AS genre_names
    FROM ranked_copies WHERE preference = 1
    UNION ALL
    SELECT kind, 'fetched', mean, genre_names
    FROM first_hits JOIN kinds USING (kind) ANTI JOIN ranked_copies USING (kind, id)
)
SELECT kind, genre_name, count(*) AS title_count, count(*) FILTER (origin <> 'main') AS added_count,
       count(mean) AS scored_count, sum(100 * mean)::DOUBLE / (100 * count(mean)) AS average_mean
FROM (SELECT *, unnest(genre_names) AS genre_name FROM winners)
GROUP BY kind, genre_name
