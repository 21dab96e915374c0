, days AS (
    SELECT series_id, run_date, lag(run_date) OVER (PARTITION BY series_id ORDER BY run_date) AS previous
    FROM (SELECT DISTINCT series_id, run_date FROM history)
),
newer AS (SELECT h.*, d.previous FROM history h JOIN days d USING (series_id, run_date)),
older AS (SELECT h.*, d.run_date AS next FROM history h JOIN days d ON d.series_id = h.series_id AND d.previous = h.run_date)
SELECT coalesce(n.series_id, o.series_id) AS series_id, coalesce(n.season, o.season) AS season,
       coalesce(n.episode_number, o.episode_number) AS episode_number, coalesce(n.run_date, o.next) AS changed_on,
       CASE WHEN o.series_id IS NULL THEN 'added' WHEN n.series_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.title, n.vote_average, n.vote_count, n.air_date, n.directors, n.total_season_vote_count
FROM newer n FULL JOIN older o ON o.series_id = n.series_id AND o.season = n.season
    AND o.episode_number = n.episode_number AND o.next = n.run_date
WHERE o.series_id IS NULL OR n.series_id IS NULL
   OR (n.title, n.vote_average, n.vote_count, n.air_date, n.directors, n.total_season_vote_count)
      IS DISTINCT FROM (o.title, o.vote_average, o.vote_count, o.air_date, o.directors, o.total_season_vote_count)
