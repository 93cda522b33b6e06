-- Each season's anime, against the same season a year before.
WITH seasons AS (
    SELECT start_season.year AS year, start_season.season AS season, count(*) AS anime_count,
           sum(num_list_users)::BIGINT AS users_listed,
           sum(100 * mean)::DOUBLE / (100 * count(mean)) AS average_mean,
           len(list_distinct(flatten(list([studio.id FOR studio IN studios])))) AS studio_count
    FROM titles
    WHERE kind = 'anime' AND start_season.year IS NOT NULL
      AND start_season.season IN ('winter', 'spring', 'summer', 'fall')
    GROUP BY ALL
)
SELECT this.*, this.anime_count - coalesce(earlier.anime_count, 0) AS count_change
FROM seasons this
LEFT JOIN seasons earlier ON earlier.season = this.season AND earlier.year = this.year::BIGINT - 1
