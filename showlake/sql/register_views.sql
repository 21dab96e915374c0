SELECT 'fact_episodes' AS name, (SELECT count(*) FROM fact) AS row_count
UNION ALL SELECT 'dim_seasons', (SELECT count(*) FROM (SELECT DISTINCT series_id, season_id, total_season_vote_count FROM fact))
UNION ALL SELECT 'dim_episodes', (SELECT count(*) FROM (SELECT DISTINCT series_id, season_id, episode_number, title, air_date FROM fact))
UNION ALL SELECT 'dim_cast', (SELECT count(*) FROM (SELECT DISTINCT series_id, season, episode_number, actor, character FROM kept_actors))
UNION ALL SELECT 'dim_directors', (SELECT count(DISTINCT tok) FROM (SELECT unnest(string_split(directors, ',')) AS tok FROM fact))
UNION ALL SELECT 'dim_dates', (SELECT count(*) FROM (SELECT DISTINCT air_date FROM fact))
UNION ALL SELECT 'full_view', (
    SELECT sum(greatest(1, coalesce(c.n, 0))) FROM fact f LEFT JOIN (
        SELECT series_id, season, episode_number, count(*) AS n
        FROM (SELECT DISTINCT series_id, season, episode_number, actor, character FROM kept_actors)
        GROUP BY ALL) c
    ON c.series_id = f.series_id AND c.season = f.season_id AND c.episode_number = f.episode_number)
