SELECT series_id, season, episode_number, run_date, title, vote_average, vote_count, air_date FROM listed
