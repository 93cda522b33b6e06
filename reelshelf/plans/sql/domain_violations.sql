-- The enum values of stored and staged rows that their domain lacks.
SELECT kind || if(origin = 'main', '_docs', '_staged') AS table_name,
       seq, domain AS field, id, value
FROM (SELECT kind, origin, seq, id, nsfw, start_season.season, media_type, rating, status
      FROM ranked_copies)
UNPIVOT (value FOR domain IN (nsfw, season, media_type, rating, status))
ANTI JOIN domain_values USING (domain, value)
