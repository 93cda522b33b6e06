-- The columns of the anime and manga tables.
SELECT t.kind, t.id, original_title, en_title, jp_title, main_picture.large AS cover,
       CASE WHEN alternative_titles.synonyms IS NOT NULL
            THEN coalesce(array_to_string(alternative_titles.synonyms, '|'), '') END AS synonyms,
       began.parsed_date AS start_date, ended.parsed_date AS end_date, synopsis,
       CASE WHEN nsfw IN ('white', 'gray', 'black') THEN nsfw END AS nsfw,
       created.instant AS created_at, updated.instant AS updated_at,
       nullif(media_type, '') AS media_type, nullif(rating, '') AS rating,
       nullif(status, '') AS status, num_episodes AS episodes, num_volumes AS volumes,
       num_chapters AS chapters,
       CASE WHEN start_season.season IN ('winter', 'spring', 'summer', 'fall')
            THEN start_season.season END AS season
FROM titles t
LEFT JOIN dates began ON began.kind = t.kind AND began.seq = t.seq AND began.field = 'start_date'
LEFT JOIN dates ended ON ended.kind = t.kind AND ended.seq = t.seq AND ended.field = 'end_date'
LEFT JOIN instants created ON created.raw_value = t.created_at
LEFT JOIN instants updated ON updated.raw_value = t.updated_at
