-- Each title's longest variant.
SELECT kind, id, greatest(length(title), length(en_title), length(jp_title))::INTEGER AS max_length,
       CASE max_length WHEN length(title) THEN 'original' WHEN length(en_title) THEN 'en'
            ELSE 'jp' END AS title_version,
       CASE title_version WHEN 'original' THEN title WHEN 'en' THEN en_title
            ELSE jp_title END AS longest
FROM titles
