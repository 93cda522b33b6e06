-- The main fields of each manga hit.
SELECT seq, id, title,
       CASE WHEN json_type(doc, '$.alternative_titles.ja') = 'VARCHAR'
            THEN doc ->> '$.alternative_titles.ja' END AS jp_title,
       CASE WHEN json_type(doc, '$.main_picture.large') = 'VARCHAR'
            THEN doc ->> '$.main_picture.large' END AS cover,
       CASE WHEN json_type(doc, '$.start_date') = 'VARCHAR'
            THEN doc ->> '$.start_date' END AS start_date,
       CASE WHEN json_type(doc, '$.status') = 'VARCHAR'
            THEN doc ->> '$.status' END AS status,
       mean, num_list_users,
       CASE WHEN json_type(doc, '$.num_volumes') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(doc ->> '$.num_volumes' AS INTEGER) END AS num_volumes,
       CASE WHEN json_type(doc, '$.num_chapters') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(doc ->> '$.num_chapters' AS INTEGER) END AS num_chapters,
       CASE WHEN json_type(doc, '$.genres') = 'ARRAY'
            THEN json_array_length(doc, '$.genres')::INTEGER END AS genre_entries,
       CASE WHEN json_type(doc, '$.authors') = 'ARRAY'
            THEN json_array_length(doc, '$.authors')::INTEGER END AS author_entries,
       CASE WHEN json_type(doc, '$.authors[0].last_name') = 'VARCHAR'
            THEN doc ->> '$.authors[0].last_name' END AS first_author
FROM hits
WHERE kind = 'manga'
