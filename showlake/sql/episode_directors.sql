SELECT series_id, season_id, episode_number, director_name FROM bridge
