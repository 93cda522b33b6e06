-- Every author's sum of scores, scaled from 1 to 10.
WITH credits AS (
    SELECT id, mean, author.id AS author_id, min(author.last_name) AS last_name
    FROM (SELECT id, mean, unnest(authors) AS author FROM titles)
    WHERE mean IS NOT NULL AND author.id IS NOT NULL
    GROUP BY ALL
)
SELECT author_id, last_name, manga_count, average_mean,
       coalesce((score - min(score) OVER ())
                / nullif(max(score) OVER () - min(score) OVER (), 0), 0)
           * 9 + 1 AS normalized_weighted_score
FROM (SELECT author_id, min(last_name) AS last_name, count(*) AS manga_count,
             sum(100 * mean)::DOUBLE / (100 * count(mean)) AS average_mean, sum(mean) AS score
      FROM credits
      GROUP BY author_id)
