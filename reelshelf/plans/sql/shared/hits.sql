-- The responses with a document, and its most used members.
SELECT *,
       CASE WHEN json_type(doc, '$.title') = 'VARCHAR'
            THEN doc ->> '$.title' END AS title,
       CASE WHEN json_type(doc, '$.mean') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.mean' AS DECIMAL(4, 2)) END AS mean,
       CASE WHEN json_type(doc, '$.num_list_users') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(doc ->> '$.num_list_users' AS INTEGER) END AS num_list_users
FROM responses
WHERE outcome = 'document'
