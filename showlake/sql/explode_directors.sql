SELECT series_id, season_id, episode_number, unnest(string_split(directors, ',')) AS director FROM fact
