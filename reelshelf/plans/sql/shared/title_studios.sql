-- Each anime once for each of its studios.
SELECT *, unnest(list_distinct([studio.id FOR studio IN studios])) AS studio_id FROM titles
