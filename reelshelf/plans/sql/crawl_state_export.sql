-- Every entry of the exported arrays: documents in seq order, and dead ids in ascending order.
SELECT kind, collection, row_number() OVER (PARTITION BY kind, collection ORDER BY seq) AS position,
       id, title, alternative_titles.ja AS jp_title, mean,
       len([name FOR name IN json_keys(to_json(document))
            IF name NOT IN ('kind', 'collection', 'seq')
               AND json_type(to_json(document), '$.' || name) != 'NULL'])::INTEGER AS member_count
FROM (SELECT 'main' AS collection, * FROM stored_rows
      UNION ALL BY NAME
      SELECT 'staged' AS collection, * FROM staged) AS document
UNION ALL
SELECT kind, 'dead', row_number() OVER (PARTITION BY kind ORDER BY id), id, NULL, NULL, NULL, NULL
FROM dead_ids
WHERE kind IN ('anime', 'manga')
