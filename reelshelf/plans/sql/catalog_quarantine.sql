-- Later copies, values that load as null, and list entries that give no link or lose their name.
SELECT kind, seq, id, 'later_copy' AS reason, 'id' AS field, NULL::VARCHAR AS value,
       NULL::INTEGER AS position
FROM rejections
WHERE reason = 'repeated_id'
UNION ALL
SELECT kind, seq, id, 'faulty_value', field, raw_value, NULL FROM unconvertible
UNION ALL
SELECT kind, seq, id, 'faulty_value', field, raw_value, NULL FROM dates WHERE form = 'invalid'
UNION ALL
SELECT kind, seq, id, 'faulty_value', domain, value, NULL
FROM (SELECT kind, seq, id, nsfw, start_season.season, media_type, rating, status FROM stored_rows)
UNPIVOT (value FOR domain IN (nsfw, season, media_type, rating, status))
ANTI JOIN domain_values USING (domain, value)
UNION ALL
SELECT kind, seq, id, if(name IS NULL, 'genre_without_name', 'repeated_genre'), 'genres', name,
       place::INTEGER
FROM (SELECT kind, seq, id, unnest(genres).name AS name, generate_subscripts(genres, 1) AS place
      FROM stored_rows)
QUALIFY name IS NULL OR place > min(place) OVER (PARTITION BY kind, seq, name)
UNION ALL
SELECT 'anime', seq, id, reason, 'studios', concat_ws(' ', entry.id, entry.name), place::INTEGER
FROM (SELECT seq, id, entry, place, entry.id IS NULL AS studio_without_id,
             entry.id IS NOT NULL
                 AND place > min(place) OVER (PARTITION BY seq, entry.id) AS repeated_studio,
             entry.name != studio_name AS discarded_studio_name
      FROM (SELECT seq, id, unnest(studios) AS entry, generate_subscripts(studios, 1) AS place
            FROM anime_docs)
      LEFT JOIN studio_names ON studio_id = entry.id)
UNPIVOT (applies FOR reason IN (studio_without_id, repeated_studio, discarded_studio_name))
WHERE applies
