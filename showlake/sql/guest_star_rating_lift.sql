, series_mean AS (
    SELECT series_id, CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS m
    FROM fact GROUP BY series_id
), appearances AS (
    SELECT DISTINCT actor, series_id, CAST(season AS INTEGER) AS season_id, CAST(episode_number AS INTEGER) AS episode_number
    FROM kept_actors WHERE actor IS NOT NULL
), j AS (
    SELECT a.actor, f.vote_average, s.m
    FROM appearances a JOIN fact f USING (series_id, season_id, episode_number) JOIN series_mean s USING (series_id)
    WHERE f.vote_average IS NOT NULL
)
SELECT actor, count(*) AS episodes,
       CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS mean_rating,
       avg(m) AS series_baseline,
       CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) - avg(m) AS lift
FROM j GROUP BY actor
