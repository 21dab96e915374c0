SELECT series_id, season_id, episode_number, title, vote_average, vote_count, air_date, directors, total_season_vote_count,
       (SELECT refine_date FROM params) AS processing_date
FROM typed
