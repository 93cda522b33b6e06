-- The winning copy of each stored or staged title.
SELECT kind, id, origin, seq, title, updated_at, mean, num_list_users, copies
FROM ranked_copies
WHERE preference = 1
