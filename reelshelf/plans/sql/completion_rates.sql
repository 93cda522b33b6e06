-- Completed and dropped viewings by media type and source, with subtotals.
SELECT CASE grouping(medium, adapted_from) WHEN 0 THEN 'detail' WHEN 1 THEN 'media_type'
            ELSE 'total' END AS level,
       coalesce(medium, '(all)') AS media_type, coalesce(adapted_from, '(all)') AS source,
       count(*) AS anime_count, sum(finished)::BIGINT AS completed, sum(quit)::BIGINT AS dropped,
       (((20000 * sum(finished) + sum(finished + quit)) // nullif(2 * sum(finished + quit), 0))
           ::INTEGER * 0.01)::DECIMAL(5, 2) AS completion_percentage
FROM (SELECT coalesce(nullif(media_type, ''), '(none)') AS medium,
             coalesce(nullif(source, ''), '(none)') AS adapted_from,
             completed AS finished, dropped AS quit
      FROM counted_titles
      WHERE completed IS NOT NULL AND dropped IS NOT NULL)
GROUP BY ROLLUP (medium, adapted_from)
HAVING count(*) > 0
