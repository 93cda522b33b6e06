-- Each fetcher's requests, cut wherever it pauses for more than 300 seconds.
SELECT fetcher_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS requests,
       count(*) FILTER (status_code = 200) AS answered,
       count(*) FILTER (status_code = 404) AS not_found
FROM (SELECT *, count(*) FILTER (pause > 300000000)
                OVER (PARTITION BY fetcher_id ORDER BY fetched_at) AS session_no
      FROM (SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at))
                      OVER (PARTITION BY fetcher_id ORDER BY fetched_at) AS pause
            FROM responses))
GROUP BY fetcher_id, session_no
