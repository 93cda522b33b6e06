-- What must come back about each stored title.
SELECT kind, id, title, synopsis, mean,
       CASE WHEN genres IS NOT NULL
            THEN coalesce(array_to_string([genre.name FOR genre IN genres], '|'), '') END AS genres
FROM titles
