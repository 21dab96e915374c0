SELECT series_id, season_id, episode_number, CAST(season_id AS VARCHAR) || 'x' || CAST(episode_number AS VARCHAR) AS episode_id
FROM fact
