-- The valid timestamp texts of any stored or staged row, with their instants.
SELECT raw_value, try_cast(raw_value AS TIMESTAMPTZ) AS instant
FROM (SELECT DISTINCT unnest([created_at, updated_at]) AS raw_value FROM ranked_copies)
WHERE regexp_full_match(raw_value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]\d\d:\d\d)')
  AND raw_value NOT LIKE '0000%' AND instant IS NOT NULL
