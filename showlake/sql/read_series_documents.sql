SELECT series_id, number_of_seasons, run_date FROM series WHERE run_date = (SELECT busiest_date FROM params)
