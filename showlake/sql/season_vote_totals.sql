SELECT series_id, season_number AS season, run_date,
       CAST(list_sum(list_filter(list_transform(episodes, lambda e: e.vote_count), lambda v: v IS NOT NULL)) AS BIGINT)
           AS total_vote_count,
       CAST(len(episodes) AS BIGINT) AS episode_count
FROM regular WHERE len(episodes) > 0
