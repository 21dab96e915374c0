, g AS (
    SELECT series_id, season, episode_number, run_date, vote_count, vote_average,
           lag(run_date) OVER w AS prev_run_date, lag(vote_count) OVER w AS pv, lag(vote_average) OVER w AS pr
    FROM listed WINDOW w AS (PARTITION BY series_id, season, episode_number ORDER BY run_date)
)
SELECT series_id, season, episode_number, run_date, prev_run_date, vote_count - pv AS vote_gain, vote_average - pr AS rating_change
FROM g WHERE prev_run_date IS NOT NULL
