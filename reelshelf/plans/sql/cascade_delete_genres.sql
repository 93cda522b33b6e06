-- Each title's genre links before and after the adult genres are deleted.
SELECT kind, id, count(genre_id) AS links_before, count(kept_id) AS links_after,
       coalesce(string_agg(kept_id, ',' ORDER BY kept_id), '') AS genre_ids
FROM titles
LEFT JOIN (SELECT kind, id, genre_id,
                  if(genre_name IN (SELECT * FROM adult_genres), NULL, genre_id) AS kept_id
           FROM title_genres JOIN genre_numbers USING (genre_name)) USING (kind, id)
GROUP BY kind, id
