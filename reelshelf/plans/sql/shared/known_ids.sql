-- Each id that is stored, staged or dead, with the first of these that applies.
SELECT kind, id, ['stored', 'staged', 'dead'][min(place)] AS standing
FROM (SELECT kind, id, 1 AS place FROM stored_rows
      UNION ALL SELECT kind, id, 2 FROM staged
      UNION ALL SELECT kind, id, 3 FROM dead_ids)
GROUP BY kind, id
