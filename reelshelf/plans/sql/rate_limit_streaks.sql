-- Runs of refused requests. A run is named by the number of answers before it.
SELECT fetcher_id, first(seq ORDER BY fetched_at, seq) AS first_seq, min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at, count(*) AS requests,
       last(next_at ORDER BY fetched_at, seq) AS recovered_at
FROM (SELECT *, count(*) FILTER (status_code IN (200, 404)) OVER in_time AS answers,
             lead(fetched_at) OVER in_time AS next_at
      FROM responses
      WINDOW in_time AS (PARTITION BY fetcher_id ORDER BY fetched_at, seq))
WHERE coalesce(status_code, 0) NOT IN (200, 404)
GROUP BY fetcher_id, answers
