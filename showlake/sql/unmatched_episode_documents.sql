, dkeys AS (SELECT DISTINCT series_id, season_number AS season, episode_number, run_date FROM details)
SELECT series_id, season, episode_number, run_date, 'missing' AS reason
FROM listed l WHERE NOT EXISTS (
    SELECT 1 FROM dkeys d WHERE d.series_id = l.series_id AND d.season = l.season
      AND d.episode_number = l.episode_number AND d.run_date = l.run_date)
UNION ALL
SELECT series_id, season, episode_number, run_date, 'unlisted'
FROM dkeys d WHERE NOT EXISTS (
    SELECT 1 FROM listed l WHERE d.series_id = l.series_id AND d.season = l.season
      AND d.episode_number = l.episode_number AND d.run_date = l.run_date)
