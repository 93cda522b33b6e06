-- Breadth-first search from all starts at once. A title keeps the first level that reaches it.
WITH RECURSIVE follows AS (
    SELECT kind, id AS earlier, target_id AS later FROM stored_relations
    WHERE kind = target_kind AND relation_type = 'sequel'
    UNION
    SELECT kind, target_id, id FROM stored_relations
    WHERE kind = target_kind AND relation_type = 'prequel'
),
reached (kind, id, start_id, depth) USING KEY (kind, id) AS (
    SELECT t.kind, id, id, 0 FROM titles t ANTI JOIN follows f ON f.kind = t.kind AND later = id
    UNION ALL
    SELECT f.kind, later, min(r.start_id), min(r.depth) + 1
    FROM reached r
    JOIN follows f ON f.kind = r.kind AND earlier = r.id
    ANTI JOIN recurring.reached seen ON seen.kind = f.kind AND seen.id = later
    GROUP BY f.kind, later
)
SELECT kind, id, start_id, depth FROM titles LEFT JOIN reached USING (kind, id)
