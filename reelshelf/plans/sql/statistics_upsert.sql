-- The stored measures with each title's latest hit applied.
WITH latest AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.num_scoring_users') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(doc ->> '$.num_scoring_users' AS INTEGER) END AS num_scoring_users
    FROM hits
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY fetched_at DESC, seq DESC) = 1
)
SELECT kind, id, if(h.seq IS NULL, t.mean, h.mean) AS mean,
       if(h.seq IS NULL, t.num_list_users, h.num_list_users) AS users_listed,
       if(h.seq IS NULL, t.num_scoring_users, h.num_scoring_users) AS users_scored,
       CASE WHEN t.seq IS NULL THEN 'inserted'
            WHEN h.seq IS NULL THEN 'unchanged'
            WHEN t.mean IS DISTINCT FROM h.mean
                OR t.num_list_users IS DISTINCT FROM h.num_list_users
                OR t.num_scoring_users IS DISTINCT FROM h.num_scoring_users THEN 'updated'
            ELSE 'unchanged' END AS action,
       h.fetched_at AS as_of
FROM titles t FULL JOIN latest h USING (kind, id)
