SELECT series_id, season_number, episode_number, run_date,
       coalesce(list_transform(list_filter(crew, lambda c: c.job = 'Director'), lambda c: c.name), []::VARCHAR[]) AS director_names
FROM details
