-- Every start and end date of the stored documents and the typed entries, as read leniently.
SELECT source, seq, field, kind, id, raw_value, parsed_date
FROM date_texts LEFT JOIN free_readings USING (raw_value)
