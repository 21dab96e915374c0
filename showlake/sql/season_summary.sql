SELECT series_id, season_id, CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS mean_rating, CAST(sum(vote_count) AS BIGINT) AS total_votes, count(*) AS episodes
FROM fact GROUP BY series_id, season_id
