SELECT * FROM fact WHERE season_id IN (1, 2, 3)
