SELECT l.series_id, l.season, l.episode_number, l.run_date, d.crew, d.guest_stars
FROM listed l LEFT JOIN details d ON d.series_id = l.series_id AND d.season_number = l.season
    AND d.episode_number = l.episode_number AND d.run_date = l.run_date
