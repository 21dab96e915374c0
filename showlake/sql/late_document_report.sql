, docs AS (
    SELECT 'series_docs' AS table_name, run_date, fetched_at, landed_at, [CAST(series_id AS VARCHAR)] AS k FROM series_docs
    UNION ALL
    SELECT 'season_docs', run_date, fetched_at, landed_at, [CAST(series_id AS VARCHAR), CAST(season_number AS VARCHAR)] FROM season_docs
    UNION ALL
    SELECT 'episode_docs', run_date, fetched_at, landed_at,
           [CAST(series_id AS VARCHAR), CAST(season_number AS VARCHAR), CAST(episode_number AS VARCHAR)] FROM episode_docs
)
SELECT table_name, run_date, count(*) AS row_count, count(DISTINCT k) AS documents,
       count(DISTINCT CASE WHEN CAST(timezone('UTC', landed_at) AS DATE) > run_date THEN k END) AS late,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM docs GROUP BY table_name, run_date
