, de AS (SELECT DISTINCT series_id, season_id, episode_number, title, air_date FROM fact)
SELECT f.series_id, f.season_id, f.episode_number, de.title, de.air_date
FROM fact f LEFT JOIN de ON de.series_id = f.series_id AND de.season_id = f.season_id AND de.episode_number = f.episode_number
