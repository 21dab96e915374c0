SELECT series_id, season_id, episode_number, CAST(strftime(air_date, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(year(air_date) AS INTEGER) AS year, CAST(month(air_date) AS INTEGER) AS month, CAST(day(air_date) AS INTEGER) AS day
FROM fact
