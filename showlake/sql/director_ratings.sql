SELECT series_id, director_name, count(*) AS episodes, CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS mean_rating FROM bridge GROUP BY series_id, director_name
