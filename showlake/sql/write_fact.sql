SELECT series_id, season_id, episode_number, title, vote_average, vote_count, air_date, directors, total_season_vote_count,
       CAST(processing_date + INTERVAL 1 DAY AS DATE) AS processing_date
FROM fact
