-- Each title once for each of its genres.
SELECT *, unnest(list_distinct([genre.name FOR genre IN genres])) AS genre_name FROM titles
