-- Each id's outcomes, and its latest one.
SELECT kind, id, count(*) FILTER (outcome = 'document') AS documents,
       count(*) FILTER (outcome = 'tombstone') AS tombstones,
       count(*) FILTER (outcome = 'retry') AS retries,
       last(outcome ORDER BY fetched_at, seq) AS last_outcome, max(fetched_at) AS last_fetched_at
FROM responses
GROUP BY kind, id
