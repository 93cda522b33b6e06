-- Every row of both main collections.
SELECT 'anime' AS kind, * FROM anime_docs
UNION ALL BY NAME
SELECT 'manga' AS kind, * FROM manga_docs
