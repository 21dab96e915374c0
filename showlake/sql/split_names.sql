SELECT series_id, season_id, episode_number, string_split(directors, ',') AS names FROM fact
