SELECT CAST(year(air_date) AS INTEGER) AS year, count(*) AS episodes, count(DISTINCT series_id) AS series,
       CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS mean_rating, min(vote_average) AS min_rating, max(vote_average) AS max_rating
FROM fact GROUP BY year(air_date)
