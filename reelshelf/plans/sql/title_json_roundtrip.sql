-- Titles in the legacy form. The JSON is equal as a value, not as text.
SELECT kind, id,
       json_array({'original': original_title}, {'en': en_title}, {'jp': jp_title})::VARCHAR
           AS title_json,
       original_title, en_title, jp_title
FROM (SELECT kind, id, coalesce(original_title, 'None') AS original_title,
             coalesce(en_title, 'None') AS en_title, coalesce(jp_title, 'None') AS jp_title
      FROM titles)
