-- Every start and end date of any stored row, with its form and value.
SELECT kind, seq, field, id, raw_value,
       CASE WHEN parsed_date IS NULL THEN 'invalid' ELSE shape END AS form, parsed_date
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d?-\d\d?') THEN 'full'
                WHEN regexp_full_match(raw_value, '\d{4}-\d\d?') THEN 'year_month'
                WHEN regexp_full_match(raw_value, '\d{4}') THEN 'year'
                WHEN regexp_full_match(raw_value, '\d\d?(/\d\d?/|-\d\d?-|\.\d\d?\.)\d{4}')
                THEN 'day_first' END AS shape,
           [try_cast(part AS INTEGER) FOR part IN regexp_extract_all(raw_value, '\d+')] AS written,
           if(shape = 'day_first', list_reverse(written), written || [1, 1]) AS ymd,
           CASE WHEN shape IS NOT NULL AND ymd[1] > 0
                THEN try(make_date(ymd[1], ymd[2], ymd[3])) END AS parsed_date
    FROM (SELECT kind, seq, id, start_date, end_date FROM stored_rows)
    UNPIVOT (raw_value FOR field IN (start_date, end_date))
)
