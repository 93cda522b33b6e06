-- The first valid reading of each date text that has one.
SELECT raw_value, arg_min(reading, preference) AS parsed_date,
       arg_min(precision, preference) AS precision
FROM (
    SELECT raw_value, preference,
           parts[instr(roles, 'y')] AS y, parts[instr(roles, 'm')] AS m,
           parts[instr(roles, 'd')] AS d,
           ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
            'october', 'november', 'december'] AS names,
           MAP {'winter': 1, 'spring': 4, 'summer': 7, 'fall': 10, 'autumn': 10}[m] AS season,
           try_cast(ltrim(y, '''') AS INTEGER) AS digits,
           CASE WHEN regexp_full_match(y, '\d{4}') THEN nullif(digits, 0)
                WHEN regexp_full_match(y, '''?\d\d')
                     AND (digits > 31 OR y LIKE '''%' OR roles LIKE '__y')
                THEN digits + if(digits < 75, 2000, 1900) END AS year_no,
           CASE WHEN m IS NULL THEN 1
                WHEN regexp_full_match(m, '\d\d?') THEN m::INTEGER
                WHEN m = 'sept' THEN 9
                ELSE coalesce(list_position(names, m), list_position([n[:3] FOR n IN names], m),
                              if(d IS NULL, season, NULL)) END AS month_no,
           CASE WHEN d IS NULL THEN 1
                WHEN regexp_full_match(d, '\d\d?') THEN d::INTEGER END AS day_no,
           try(make_date(year_no, month_no, day_no)) AS reading,
           CASE WHEN d IS NOT NULL THEN 'day' WHEN season IS NOT NULL THEN 'season'
                WHEN m IS NOT NULL THEN 'month' ELSE 'year' END AS precision
    FROM (
        SELECT *, unnest(['ymd', 'dmy', 'mdy', 'ydm', 'ymd', 'my', 'ym', 'y']) AS roles,
               unnest(range(8)) AS preference
        FROM date_parts
    )
    WHERE len(roles) = len(parts)
      AND (preference > 0 OR regexp_full_match(start, '\d{4}-\d\d?-\d\d?'))
)
WHERE reading IS NOT NULL
GROUP BY raw_value
