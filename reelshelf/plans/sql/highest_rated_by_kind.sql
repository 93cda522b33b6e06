-- The ten titles of each kind with the highest score.
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY mean DESC, id)::INTEGER AS position,
       id, original_title, en_title, jp_title, mean
FROM titles
WHERE mean IS NOT NULL
QUALIFY position <= 10
ORDER BY kind, position
