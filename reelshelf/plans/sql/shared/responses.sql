-- Each response once, with its outcome and, for a hit, its parsed document.
SELECT *, CASE WHEN doc IS NOT NULL THEN 'document'
               WHEN status_code = 404 THEN 'tombstone' ELSE 'retry' END AS outcome
FROM (SELECT *, CASE WHEN status_code = 200 AND json_valid(body)
                     THEN CASE WHEN len(json_keys(body)) > 0 THEN body::JSON END END AS doc
      FROM (SELECT DISTINCT * FROM fetch_log))
