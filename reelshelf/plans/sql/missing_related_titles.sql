-- The targets of links that aren't stored.
SELECT target_kind AS kind, target_id AS id, count(*) AS referrers,
       coalesce(standing, 'open') AS state
FROM (SELECT kind, id, target_kind, target_id FROM relations
      UNION SELECT kind, id, kind, unnest(recommendations).id FROM titles) links
LEFT JOIN known_ids known ON known.kind = target_kind AND known.id = target_id
WHERE target_id IS NOT NULL AND standing IS DISTINCT FROM 'stored'
GROUP BY target_kind, target_id, standing
