-- Runs of equal scores in time.
SELECT kind, id, version, mean, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY kind, id ORDER BY version) AS valid_to,
       count(*) AS observations
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY kind, id ORDER BY fetched_at, seq)
                AS version
      FROM (SELECT *, row_number() OVER in_time = 1
                      OR mean IS DISTINCT FROM lag(mean) OVER in_time AS begins
            FROM hits
            WINDOW in_time AS (PARTITION BY kind, id ORDER BY fetched_at, seq)))
GROUP BY kind, id, version, mean
