-- The number of rows in each standard report.
WITH sizes AS (
    SELECT kind,
           (SELECT count(DISTINCT genre_name) FROM title_genres WHERE kind = k.kind) AS genres,
           (SELECT least(count(*), 10) FROM titles WHERE kind = k.kind) AS listed,
           (SELECT least(count(mean), 10) FROM titles WHERE kind = k.kind) AS scored,
           (SELECT least(count(end_date - start_date), 10) FROM title_rows
            WHERE kind = k.kind) AS finished
    FROM kinds k
)
SELECT kind || '_genre_counts' AS report, genres AS row_count FROM sizes
UNION ALL SELECT 'most_listed_' || kind, listed FROM sizes
UNION ALL SELECT 'longest_' || kind || '_titles', listed FROM sizes
UNION ALL SELECT 'top_' || kind || '_by_mean', scored FROM sizes
UNION ALL SELECT 'longest_running_' || kind, finished FROM sizes
UNION ALL SELECT 'most_completed_anime', listed FROM sizes WHERE kind = 'anime'
UNION ALL SELECT 'highest_rated_by_kind', sum(scored)::BIGINT FROM sizes
UNION ALL SELECT 'studio_anime_counts', count(*) FROM studio_names
UNION ALL SELECT 'top_studios', least(count(DISTINCT studio_id), 10)
          FROM title_studios WHERE mean IS NOT NULL
UNION ALL SELECT 'season_distribution', count(DISTINCT season) FROM title_rows WHERE kind = 'anime'
UNION ALL SELECT 'genre_share', 1
