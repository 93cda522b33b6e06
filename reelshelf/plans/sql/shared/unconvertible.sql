-- The timestamps and counters that fail their rule.
SELECT kind, seq, field, id, raw_value
FROM (SELECT kind, seq, id, created_at, updated_at FROM stored_rows)
UNPIVOT (raw_value FOR field IN (created_at, updated_at))
WHERE raw_value NOT IN (SELECT raw_value FROM instants)
UNION ALL
SELECT 'anime', seq, field, id, raw_value
FROM (SELECT seq, id, unnest(statistics.status) FROM anime_docs)
UNPIVOT (raw_value FOR field IN (watching, completed, on_hold, dropped, plan_to_watch))
WHERE NOT regexp_full_match(raw_value, '\d{1,9}')
