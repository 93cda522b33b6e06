-- Ranks within each kind by score and by audience.
SELECT kind, id, score_rank, audience_rank, rank - score_rank AS rank_change,
       popularity - audience_rank AS popularity_change
FROM (SELECT *,
             CASE WHEN mean IS NOT NULL
                  THEN rank() OVER (PARTITION BY kind ORDER BY mean DESC NULLS LAST)
                  END AS score_rank,
             CASE WHEN num_list_users IS NOT NULL
                  THEN rank() OVER (PARTITION BY kind ORDER BY num_list_users DESC NULLS LAST)
                  END AS audience_rank
      FROM titles)
