-- What the bulk-load files must say about each title, with fields as COPY's text format has them.
SELECT kind, id, coalesce(t.original_title, 'None') AS original_title,
       coalesce(replace(replace(replace(replace(COLUMNS('^plain_(.*)'),
           '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N') AS '\1',
       coalesce(r.start_date::VARCHAR, '\N') AS start_date,
       coalesce(make_timestamp(epoch_us(r.updated_at))::VARCHAR || '+00', '\N') AS updated_at,
       coalesce(t.mean::VARCHAR, '\N') AS mean,
       (SELECT count(*) FROM title_genres WHERE kind = t.kind AND id = t.id) AS genre_links,
       (SELECT count(*) FROM title_studios WHERE kind = t.kind AND id = t.id) AS studio_links
FROM (
    SELECT kind, id, original_title, mean, synopsis AS plain_synopsis,
           [coalesce('"' || replace(replace(entry, '\', '\\'), '"', '\"') || '"', 'NULL')
            FOR entry IN alternative_titles.synonyms] AS entries,
           CASE WHEN entries IS NOT NULL THEN concat('{', array_to_string(entries, ','), '}') END
               AS plain_alternative_titles
    FROM titles
) t JOIN title_rows r USING (kind, id)
