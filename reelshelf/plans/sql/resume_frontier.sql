-- The gaps between neighboring stored or dead ids, fenced in by the start and the limit.
WITH taken AS (SELECT kind, id FROM stored_rows UNION SELECT kind, id FROM dead_ids),
sweeps AS (
    SELECT kind, unnest(['from_one', 'resume']) AS start_rule, unnest([0, last_id]) AS fence, top
    FROM (SELECT kind,
                 (SELECT coalesce(max(id), 0) FROM stored_rows WHERE kind = k.kind) AS last_id,
                 greatest(70000, (SELECT max(id) FROM taken WHERE kind = k.kind),
                          (SELECT max(id) FROM fetch_log WHERE kind = k.kind)) AS top
          FROM kinds k)
),
posts AS (
    SELECT kind, start_rule, id::HUGEINT AS id FROM taken JOIN sweeps USING (kind) WHERE id > fence
    UNION SELECT kind, start_rule, unnest([fence, top::HUGEINT + 1]) FROM sweeps
)
SELECT kind, start_rule, (id + 1)::BIGINT AS first_id, (next_id - 1)::BIGINT AS last_id,
       (next_id - id - 1)::BIGINT AS id_count
FROM (SELECT *, lead(id) OVER (PARTITION BY kind, start_rule ORDER BY id) AS next_id FROM posts)
WHERE next_id > id + 1
