SELECT series_id, season, episode_number, actor, character, strftime(run_date, '%Y-%m-%d') AS processing_date
FROM actor_history WHERE run_date = (SELECT busiest_date FROM params)
