-- The relations between two different stored titles.
SELECT r.*
FROM relations r JOIN titles t ON t.kind = r.target_kind AND t.id = r.target_id
WHERE r.kind <> r.target_kind OR r.id <> r.target_id
