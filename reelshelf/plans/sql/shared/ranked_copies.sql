-- Stored and staged rows, numbered in the order in which a merge prefers them.
SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY origin, seq) AS preference,
       count(*) OVER (PARTITION BY kind, id) AS copies
FROM (SELECT 'main' AS origin, * FROM stored_rows
      UNION ALL BY NAME
      SELECT 'staged' AS origin, * FROM staged)
