-- The dead ids that have a document somewhere.
SELECT kind, id,
       EXISTS (SELECT 1 FROM stored_rows WHERE kind = d.kind AND id = d.id) AS in_main,
       EXISTS (SELECT 1 FROM staged WHERE kind = d.kind AND id = d.id) AS in_staging,
       coalesce(hit_count, 0) AS hits, last_answer
FROM (SELECT DISTINCT * FROM dead_ids) d
JOIN known_ids USING (kind, id)
LEFT JOIN (SELECT kind, id, count(doc) AS hit_count,
                  last(outcome ORDER BY fetched_at, seq) AS last_answer
           FROM responses
           WHERE outcome <> 'retry'
           GROUP BY kind, id) USING (kind, id)
WHERE standing <> 'dead' OR hit_count > 0
