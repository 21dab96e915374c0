SELECT series_id, count(DISTINCT season_id) AS seasons, count(*) AS episodes, CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS mean_rating,
       CAST(sum(vote_count) AS BIGINT) AS total_votes, min(air_date) AS first_air_date, max(air_date) AS last_air_date
FROM fact GROUP BY series_id
