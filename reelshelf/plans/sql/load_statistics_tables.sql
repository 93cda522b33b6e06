-- The statistics table, with each row's title.
SELECT row_number() OVER (ORDER BY kind, id) AS statistics_id, kind, id AS title_id, mean, rank,
       popularity, num_list_users AS users_listed, num_scoring_users AS users_scored,
       watching, completed, on_hold, dropped, plan_to_watch
FROM counted_titles
