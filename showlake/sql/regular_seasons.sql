SELECT series_id, season_number, run_date, episodes FROM regular
