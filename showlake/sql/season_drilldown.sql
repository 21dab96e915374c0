, target AS (
    SELECT series_id, min(season_id) AS season_id FROM fact GROUP BY series_id
    ORDER BY count(*) DESC, series_id LIMIT 1
)
SELECT f.episode_number, f.title, f.vote_average, f.vote_count, f.air_date
FROM fact f JOIN target USING (series_id, season_id)
ORDER BY f.episode_number
