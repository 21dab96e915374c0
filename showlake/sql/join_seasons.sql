, ds AS (SELECT DISTINCT series_id, season_id, total_season_vote_count AS total_vote_count FROM fact)
SELECT f.series_id, f.season_id, f.episode_number, ds.total_vote_count AS season_total_vote_count
FROM fact f LEFT JOIN ds ON ds.series_id = f.series_id AND ds.season_id = f.season_id
