-- The 70,000 smallest unknown ids of each kind, found by listing enough ids one by one.
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) AS position,
       (position + 99) // 100 AS batch_no
FROM (SELECT kind, unnest(generate_series(1, 70000 + (SELECT count(*) FROM known_ids))) AS id
      FROM kinds)
ANTI JOIN known_ids USING (kind, id)
QUALIFY position <= 70000
