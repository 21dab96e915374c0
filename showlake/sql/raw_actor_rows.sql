SELECT series_id, season, episode_number, run_date, actor, character FROM actor_history
