, dated AS (
    SELECT series_id, season, episode_number, run_date, title,
           CASE WHEN regexp_full_match(air_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(air_date AS DATE) END AS air_date
    FROM listed
),
marked AS (
    SELECT *, row_number() OVER e = 1 OR title IS DISTINCT FROM lag(title) OVER e OR air_date IS DISTINCT FROM lag(air_date) OVER e AS changed
    FROM dated WINDOW e AS (PARTITION BY series_id, season, episode_number ORDER BY run_date)
),
numbered AS (
    SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY series_id, season, episode_number ORDER BY run_date) AS version FROM marked
),
versions AS (
    SELECT series_id, season, episode_number, version, min(run_date) AS valid_from, any_value(title) AS title,
           any_value(air_date) AS air_date, count(*) AS snapshots
    FROM numbered GROUP BY series_id, season, episode_number, version
)
SELECT series_id, season, episode_number, valid_from,
       lead(valid_from) OVER (PARTITION BY series_id, season, episode_number ORDER BY version) AS valid_to,
       title, air_date, snapshots
FROM versions
