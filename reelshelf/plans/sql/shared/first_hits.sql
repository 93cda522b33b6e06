-- The lowest-seq hit of each kind and id, with its distinct genre names.
SELECT *, list_distinct([name ->> '$' FOR name IN json_extract(doc, '$.genres[*].name')
                         IF json_type(name) = 'VARCHAR']) AS genre_names
FROM hits
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq) = 1
