-- The main fields of each anime hit.
SELECT seq, id, title,
       CASE WHEN json_type(doc, '$.alternative_titles.en') = 'VARCHAR'
            THEN doc ->> '$.alternative_titles.en' END AS en_title,
       CASE WHEN json_type(doc, '$.start_date') = 'VARCHAR'
            THEN doc ->> '$.start_date' END AS start_date,
       CASE WHEN json_type(doc, '$.start_season.season') = 'VARCHAR'
            THEN doc ->> '$.start_season.season' END AS season,
       CASE WHEN json_type(doc, '$.media_type') = 'VARCHAR'
            THEN doc ->> '$.media_type' END AS media_type,
       mean, num_list_users,
       CASE WHEN json_type(doc, '$.num_episodes') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(doc ->> '$.num_episodes' AS INTEGER) END AS num_episodes,
       CASE WHEN json_type(doc, '$.genres') = 'ARRAY'
            THEN json_array_length(doc, '$.genres')::INTEGER END AS genre_entries,
       CASE WHEN json_type(doc, '$.studios') = 'ARRAY'
            THEN json_array_length(doc, '$.studios')::INTEGER END AS studio_entries,
       CASE WHEN regexp_full_match(doc ->> '$.statistics.status.completed', '\d{1,9}')
            THEN (doc ->> '$.statistics.status.completed')::INTEGER END AS completed
FROM hits
WHERE kind = 'anime'
