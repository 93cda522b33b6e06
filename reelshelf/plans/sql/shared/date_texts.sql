-- Every start and end date that is written anywhere, with the name of its table.
SELECT * FROM (
    SELECT kind || '_docs' AS source, seq, kind, id, start_date, end_date FROM stored_rows
    UNION ALL
    SELECT 'title_dates', seq, kind, id, start_date, end_date FROM title_dates
) UNPIVOT (raw_value FOR field IN (start_date, end_date))
