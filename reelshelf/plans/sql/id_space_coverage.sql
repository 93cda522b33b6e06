-- The ids of each block of a thousand, by standing.
SELECT kind, (id - 1) // 1000 * 1000 + 1 AS first_id,
       count(*) FILTER (standing = 'stored') AS stored_count,
       count(*) FILTER (standing = 'staged') AS staged_count,
       count(*) FILTER (standing = 'dead') AS dead_count, 1000 - count(*) AS open_count
FROM known_ids JOIN kinds USING (kind)
WHERE id >= 1
GROUP BY ALL
