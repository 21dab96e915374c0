SELECT series_id, season, episode_number, title, vote_average, vote_count, air_date, directors, total_season_vote_count
FROM history WHERE run_date = (SELECT busiest_date FROM params)
