SELECT t.series_id, t.season_id, t.episode_number, t.title, t.vote_average, t.vote_count, t.air_date, t.directors,
       t.total_season_vote_count, t.run_date AS processing_date
FROM typed t JOIN latest USING (series_id, run_date)
