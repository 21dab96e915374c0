SELECT l.*, t.total_season_vote_count FROM listed l JOIN season_totals t USING (series_id, season, run_date)
