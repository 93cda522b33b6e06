-- Every entry of every good page.
SELECT seq, walk_id, page_no, pos::INTEGER AS pos, year, season,
       CASE WHEN json_type(entry, '$.node.id') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(entry ->> '$.node.id' AS BIGINT) END AS anime_id,
       CASE WHEN json_type(entry, '$.node.title') = 'VARCHAR'
            THEN entry ->> '$.node.title' END AS title,
       coalesce(json_normalize(entry)::VARCHAR, 'null') AS item
FROM (SELECT *, unnest(json_extract(doc, '$.data[*]')) AS entry, unnest(range(item_count)) AS pos
      FROM parsed_pages
      WHERE item_count IS NOT NULL)
