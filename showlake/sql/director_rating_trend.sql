SELECT b.director_name, CAST(year(f.air_date) AS INTEGER) AS year, count(*) AS episodes,
       CAST(sum(CAST(b.vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(b.vote_average) AS mean_rating
FROM bridge b JOIN fact f USING (series_id, season_id, episode_number)
GROUP BY b.director_name, year(f.air_date)
