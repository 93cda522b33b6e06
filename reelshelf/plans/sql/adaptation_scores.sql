-- The stored anime and manga that list each other as adaptations.
SELECT anime_id, manga_id, listed_by, a.mean AS anime_mean, m.mean AS manga_mean,
       a.mean - m.mean AS mean_difference
FROM (SELECT if(kind = 'anime', id, target_id) AS anime_id,
             if(kind = 'manga', id, target_id) AS manga_id,
             if(count(DISTINCT kind) = 2, 'both', min(kind)) AS listed_by
      FROM relations
      WHERE kind <> target_kind AND relation_type = 'adaptation'
      GROUP BY anime_id, manga_id)
JOIN titles a ON a.kind = 'anime' AND a.id = anime_id
JOIN titles m ON m.kind = 'manga' AND m.id = manga_id
