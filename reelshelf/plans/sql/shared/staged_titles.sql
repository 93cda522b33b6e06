-- The first copy of each staged title.
SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq) = 1
