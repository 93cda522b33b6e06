-- Every staged row of both kinds.
SELECT 'anime' AS kind, * FROM anime_staged
UNION ALL BY NAME
SELECT 'manga' AS kind, * FROM manga_staged
