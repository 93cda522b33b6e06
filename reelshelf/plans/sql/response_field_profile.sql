-- The top-level members of the hits, by kind and JSON type.
SELECT kind, field,
       CASE member_type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number'
            WHEN 'BIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
            ELSE lower(member_type) END AS json_type,
       count(*) AS hits, count(*) / any_value(kind_hits) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS member_type
      FROM (SELECT kind, fetched_at, doc, count(*) OVER (PARTITION BY kind) AS kind_hits FROM hits))
GROUP BY ALL
