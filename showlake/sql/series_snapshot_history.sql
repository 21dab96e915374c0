, runs AS (
    SELECT series_id, count(DISTINCT run_date) AS runs, min(run_date) AS first_run_date, max(run_date) AS last_run_date
    FROM series GROUP BY series_id
), kept_days AS (
    SELECT l.series_id, l.run_date AS kept_run_date, count(*) AS kept_episodes
    FROM listed l JOIN (SELECT series_id, max(run_date) AS run_date FROM listed GROUP BY series_id) m USING (series_id, run_date)
    GROUP BY l.series_id, l.run_date
)
SELECT r.series_id, r.runs, r.first_run_date, r.last_run_date, k.kept_run_date, coalesce(k.kept_episodes, 0) AS kept_episodes
FROM runs r LEFT JOIN kept_days k USING (series_id)
