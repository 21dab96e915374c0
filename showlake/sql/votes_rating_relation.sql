, pts AS (
    SELECT series_id, CAST(vote_count AS DOUBLE) AS x, vote_average AS y
    FROM fact WHERE vote_count IS NOT NULL AND vote_average IS NOT NULL
), keys AS (SELECT DISTINCT series_id FROM fact),
m AS (
    SELECT series_id, count(*) AS n, covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy, avg(x) AS mx, avg(y) AS my
    FROM pts GROUP BY series_id
)
SELECT series_id, coalesce(m.n, 0) AS n,
       CASE WHEN m.n >= 2 AND m.vx > 0 AND m.vy > 0 THEN m.cxy / (sqrt(m.vx) * sqrt(m.vy)) END AS r,
       CASE WHEN m.n >= 2 AND m.vx > 0 THEN m.cxy / m.vx END AS slope,
       CASE WHEN m.n >= 2 AND m.vx > 0 THEN m.my - (m.cxy / m.vx) * m.mx END AS intercept
FROM keys LEFT JOIN m USING (series_id)
