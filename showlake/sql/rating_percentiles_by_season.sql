, v AS (
    SELECT series_id, season_id, vote_average,
           row_number() OVER (PARTITION BY series_id, season_id ORDER BY vote_average) AS pos,
           count(*) OVER (PARTITION BY series_id, season_id) AS n
    FROM fact WHERE vote_average IS NOT NULL
)
SELECT series_id, season_id, max(n) AS n,
       max(CASE WHEN pos = CAST(ceil(0.5 * n) AS BIGINT) THEN vote_average END) AS median,
       max(CASE WHEN pos = CAST(ceil(0.9 * n) AS BIGINT) THEN vote_average END) AS p90
FROM v GROUP BY series_id, season_id
