SELECT series_id, season_id, episode_number, run_date, title, vote_average, vote_count, air_date, total_season_vote_count
FROM typed
