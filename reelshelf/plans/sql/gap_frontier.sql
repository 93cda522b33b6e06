-- The gaps between neighboring known ids, with a fence at 0 and after the limit.
WITH known AS (
    SELECT kind, id::HUGEINT AS id FROM known_ids JOIN kinds USING (kind) WHERE id > 0
    UNION SELECT kind, 0 FROM kinds
),
posts AS (
    SELECT * FROM known UNION SELECT kind, greatest(70000, max(id)) + 1 FROM known GROUP BY kind
)
SELECT kind, (id + 1)::BIGINT AS first_id, (next_id - 1)::BIGINT AS last_id,
       (next_id - id - 1)::BIGINT AS id_count
FROM (SELECT *, lead(id) OVER (PARTITION BY kind ORDER BY id) AS next_id FROM posts)
WHERE next_id > id + 1
