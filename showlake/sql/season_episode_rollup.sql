SELECT series_id, season_id, episode_number, 0 AS level, vote_average AS mean_rating, CAST(vote_count AS BIGINT) AS total_votes
FROM fact
UNION ALL
SELECT series_id, season_id, NULL, 1, CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average), CAST(sum(vote_count) AS BIGINT) FROM fact GROUP BY series_id, season_id
