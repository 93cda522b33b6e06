-- Every id that is known after the answers for unknown ids are taken in.
SELECT kind, id, origin, seq, title
FROM (
    SELECT kind, id, 'main' AS origin, seq, title, 1 AS preference FROM stored_rows
    UNION ALL
    SELECT kind, id, 'staged', seq, title, 2 FROM staged
    UNION ALL
    SELECT kind, id, 'old_tombstone', NULL, NULL, 3 FROM dead_ids JOIN kinds USING (kind)
    UNION ALL
    SELECT kind, id, 'recovered', seq, title, 4
    FROM first_answers WHERE id >= 1 AND outcome = 'document'
    UNION ALL
    SELECT kind, id, 'new_tombstone', NULL, NULL, 5
    FROM first_answers WHERE id >= 1 AND outcome = 'tombstone'
)
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY preference, seq) = 1
