-- Every title's franchise, by following all links in both directions from every title.
WITH RECURSIVE links AS (
    SELECT kind, id, target_kind, target_id FROM stored_relations
    UNION SELECT target_kind, target_id, kind, id FROM stored_relations
),
reach AS (
    SELECT kind, id, kind AS member_kind, id AS member_id FROM titles
    UNION
    SELECT r.kind, r.id, l.target_kind, l.target_id
    FROM reach r JOIN links l ON l.kind = r.member_kind AND l.id = r.member_id
)
SELECT kind, id, min(member_kind) AS franchise_kind,
       first(member_id ORDER BY member_kind, member_id) AS franchise_id, count(*) AS franchise_size
FROM reach
GROUP BY kind, id
