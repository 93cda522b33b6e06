-- The collections after taking in the answers for ids above the highest stored one.
SELECT kind, id, origin, seq, title
FROM (
    SELECT kind, id, 'main' AS origin, seq, title, 1 AS preference FROM stored_rows
    UNION ALL
    SELECT kind, id, 'fetched', seq, title, 2
    FROM first_answers a ANTI JOIN dead_ids USING (kind, id)
    WHERE outcome = 'document'
      AND id > (SELECT coalesce(max(d.id), 0) FROM stored_rows d WHERE d.kind = a.kind)
    UNION ALL
    SELECT kind, id, 'staged', seq, title, 3 FROM staged
)
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY preference, seq) = 1
