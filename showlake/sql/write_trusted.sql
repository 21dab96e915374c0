SELECT series_id, season, episode_number, actor, character, run_date AS processing_date FROM actor_history
