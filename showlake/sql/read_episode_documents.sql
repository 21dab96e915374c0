SELECT series_id, season_number, episode_number,
       list_transform(crew, lambda c: {'name': c.name, 'job': c.job}) AS crew,
       list_transform(guest_stars, lambda g: {'name': g.name, 'character': g.character}) AS guest_stars
FROM details WHERE run_date = (SELECT busiest_date FROM params)
