-- The unknown ids whose every response was a retry.
SELECT kind, id, count(*) AS attempts, min(fetched_at) AS first_attempt,
       max(fetched_at) AS last_attempt, last(status_code ORDER BY fetched_at, seq) AS last_status
FROM responses ANTI JOIN known_ids USING (kind, id)
GROUP BY kind, id
HAVING bool_and(outcome = 'retry')
