-- Each spelling of a studio that has no id or several names.
SELECT if(id IS NULL, 'no_id', 'several_names') AS problem, id, name, count(*) AS entries
FROM (SELECT unnest(studio)
      FROM (SELECT unnest(studios) AS studio FROM anime_docs)
      WHERE studio IS NOT NULL)
GROUP BY id, name
QUALIFY id IS NULL OR count(name) OVER (PARTITION BY id) > 1
