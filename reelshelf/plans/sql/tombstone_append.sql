-- Each id's tombstones, old and from the log.
SELECT kind, id, count(*) AS entries, count(*) FILTER (added) AS added_entries
FROM (SELECT kind, id, false AS added FROM dead_ids
      UNION ALL SELECT kind, id, true FROM responses WHERE status_code = 404)
GROUP BY kind, id
