-- What the exported line of each title holds.
SELECT kind, id, title,
       CASE WHEN json_type(doc, '$.alternative_titles.ja') = 'VARCHAR'
            THEN doc ->> '$.alternative_titles.ja' END AS jp_title,
       len(list_distinct(json_keys(doc)))::INTEGER AS member_count
FROM first_hits
