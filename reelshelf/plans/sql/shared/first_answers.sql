-- The response that settles each anime or manga id: its first hit or 404.
SELECT kind, id, seq, outcome,
       CASE WHEN json_type(doc, '$.title') = 'VARCHAR'
            THEN doc ->> '$.title' END AS title
FROM responses
WHERE outcome <> 'retry' AND kind IN ('anime', 'manga')
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq) = 1
