-- Each losing copy beside the winner.
SELECT loser.kind, loser.origin, loser.seq, loser.id,
       winner.origin AS winner_origin, winner.seq AS winner_seq,
       loser.title IS DISTINCT FROM winner.title OR loser.mean IS DISTINCT FROM winner.mean
           OR loser.num_list_users IS DISTINCT FROM winner.num_list_users AS differs,
       lost.instant > won.instant AS newer
FROM ranked_copies loser
JOIN ranked_copies winner USING (kind, id)
LEFT JOIN instants lost ON lost.raw_value = loser.updated_at
LEFT JOIN instants won ON won.raw_value = winner.updated_at
WHERE loser.preference > 1 AND winner.preference = 1
