SELECT series_id, season, episode_number, title, vote_average, vote_count, air_date, directors, total_season_vote_count,
       run_date AS processing_date
FROM history
WHERE run_date >= (SELECT refine_date - 60 FROM params)
   OR (series_id, run_date) IN (SELECT (series_id, run_date) FROM latest)
