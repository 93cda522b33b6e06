-- The ten studios with the largest sum of scores.
SELECT studio_id, studio_name, anime_count, average_mean,
       coalesce((score - min(score) OVER ())
                / nullif(max(score) OVER () - min(score) OVER (), 0), 0)
           * 9 + 1 AS normalized_weighted_score
FROM (SELECT studio_id, count(*) AS anime_count,
             sum(100 * mean)::DOUBLE / (100 * count(mean)) AS average_mean, sum(mean) AS score
      FROM title_studios
      WHERE mean IS NOT NULL
      GROUP BY studio_id)
JOIN studio_names USING (studio_id)
ORDER BY score DESC, studio_id
LIMIT 10
