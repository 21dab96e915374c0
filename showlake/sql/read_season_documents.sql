SELECT series_id, season_number,
       list_transform(episodes, lambda e: {'episode_number': e.episode_number, 'name': e.name,
           'vote_average': e.vote_average, 'vote_count': e.vote_count, 'air_date': e.air_date}) AS episodes
FROM seasons WHERE run_date = (SELECT busiest_date FROM params)
