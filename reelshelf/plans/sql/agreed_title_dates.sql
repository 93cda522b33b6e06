-- For each title and field, the reading with most votes, then the finest, then the first entered.
SELECT kind, id, field, parsed_date AS date, precision,
       if(parsed_date IS NULL, 0, count(*)) AS votes,
       (sum(count(*)) OVER title)::BIGINT AS entries,
       (sum(count(*) - count(parsed_date)) OVER title)::BIGINT AS unreadable
FROM date_texts LEFT JOIN free_readings USING (raw_value)
WHERE source = 'title_dates'
GROUP BY kind, id, field, parsed_date, precision
WINDOW title AS (PARTITION BY kind, id, field)
QUALIFY row_number() OVER (
    PARTITION BY kind, id, field
    ORDER BY votes DESC, list_position(['day', 'month', 'season', 'year'], precision), min(seq)
) = 1
