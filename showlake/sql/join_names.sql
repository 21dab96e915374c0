SELECT series_id, season, episode_number, run_date, directors FROM history
