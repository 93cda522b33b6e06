-- Each title with its five viewer counters as numbers.
SELECT *,
       try_cast(regexp_extract(counters.watching, '^\d{1,9}$') AS INTEGER) AS watching,
       try_cast(regexp_extract(counters.completed, '^\d{1,9}$') AS INTEGER) AS completed,
       try_cast(regexp_extract(counters.on_hold, '^\d{1,9}$') AS INTEGER) AS on_hold,
       try_cast(regexp_extract(counters.dropped, '^\d{1,9}$') AS INTEGER) AS dropped,
       try_cast(regexp_extract(counters.plan_to_watch, '^\d{1,9}$') AS INTEGER) AS plan_to_watch
FROM (SELECT *, statistics.status AS counters FROM titles)
