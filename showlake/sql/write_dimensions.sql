SELECT 'dim_seasons' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT series_id, season_id, total_season_vote_count FROM fact)) AS row_count
UNION ALL SELECT 'dim_episodes', (SELECT count(*) FROM (SELECT DISTINCT series_id, season_id, episode_number, title, air_date FROM fact))
UNION ALL SELECT 'dim_cast', (SELECT count(*) FROM (SELECT DISTINCT series_id, season, episode_number, actor, character FROM kept_actors))
UNION ALL SELECT 'dim_directors', (SELECT count(DISTINCT tok) FROM (SELECT unnest(string_split(directors, ',')) AS tok FROM fact))
UNION ALL SELECT 'dim_dates', (SELECT count(*) FROM (SELECT DISTINCT air_date FROM fact))
