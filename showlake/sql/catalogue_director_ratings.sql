SELECT director_name, count(*) AS episodes, count(DISTINCT series_id) AS series, CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS mean_rating
FROM bridge GROUP BY director_name
