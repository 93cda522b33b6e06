-- Each reason for which a strict load rejects a stored row.
SELECT kind, seq, reason, id
FROM (SELECT kind, seq, id,
             seq > min(seq) OVER (PARTITION BY kind, id) AS repeated_id,
             alternative_titles.synonyms IS NULL AS no_synonyms,
             list_count(names) > list_unique(names) AS repeated_genre,
             kind = 'anime' AND statistics.status IS NULL AS no_statistics,
             list_count(ids) > list_unique(ids) AS repeated_studio,
             len(ids) > list_count(ids) AS studio_without_id
      FROM (SELECT *, [genre.name FOR genre IN genres] AS names,
                   [studio.id FOR studio IN studios] AS ids
            FROM stored_rows))
UNPIVOT (applies FOR reason IN (repeated_id, no_synonyms, repeated_genre, no_statistics,
                                repeated_studio, studio_without_id))
WHERE applies
