SELECT d.series_id, d.season_number AS season, d.episode_number, d.run_date, g.name AS actor, g.character AS character
FROM details d, unnest(d.guest_stars) AS u(g)
