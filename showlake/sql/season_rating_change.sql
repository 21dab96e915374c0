, s AS (SELECT series_id, season_id, CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS mean_rating FROM fact GROUP BY series_id, season_id)
SELECT series_id, season_id, mean_rating,
       lag(season_id) OVER (PARTITION BY series_id ORDER BY season_id) AS prev_season_id,
       lag(mean_rating) OVER (PARTITION BY series_id ORDER BY season_id) AS prev_mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY series_id ORDER BY season_id) AS change
FROM s
