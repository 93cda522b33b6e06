-- Every entry of a title's lists of related titles.
SELECT kind, id, target_kind, entry.id AS target_id, entry.relation_type
FROM (SELECT kind, id, 'anime' AS target_kind, unnest(related_anime) AS entry FROM titles
      UNION ALL SELECT kind, id, 'manga', unnest(related_manga) FROM titles)
WHERE entry.id IS NOT NULL
