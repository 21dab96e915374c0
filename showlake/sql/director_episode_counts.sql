SELECT series_id, director_name, count(*) AS episodes FROM bridge GROUP BY series_id, director_name
