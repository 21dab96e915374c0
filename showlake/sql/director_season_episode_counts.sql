SELECT series_id, season_id, director_name, count(*) AS episodes FROM bridge GROUP BY series_id, season_id, director_name
