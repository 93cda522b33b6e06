"""Models that infer missing catalog data: scores, genres, audience clusters and recommendations."""
