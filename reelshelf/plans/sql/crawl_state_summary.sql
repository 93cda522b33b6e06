-- The size of each kind's collections.
SELECT kind,
       (SELECT coalesce(max(id), 0) FROM stored_rows WHERE kind = k.kind) AS last_id,
       (SELECT count(*) FROM stored_rows WHERE kind = k.kind) AS main_rows,
       (SELECT count(*) FROM titles WHERE kind = k.kind) AS main_ids,
       (SELECT count(*) FROM staged WHERE kind = k.kind) AS staged_rows,
       (SELECT count(*) FROM known_ids
        WHERE kind = k.kind AND standing = 'staged') AS staged_new_ids,
       (SELECT count(*) FROM dead_ids WHERE kind = k.kind) AS tombstone_rows,
       (SELECT count(DISTINCT id) FROM dead_ids WHERE kind = k.kind) AS tombstone_ids,
       (SELECT count(*) FROM known_ids WHERE kind = k.kind) AS known_ids
FROM kinds k
