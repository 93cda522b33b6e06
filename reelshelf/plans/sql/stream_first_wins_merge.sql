-- The stored titles, and the first hit of every other id.
SELECT kind, id, 'main' AS origin, seq, title FROM titles
UNION ALL
SELECT kind, id, 'fetched', seq, title FROM first_hits ANTI JOIN titles USING (kind, id)
