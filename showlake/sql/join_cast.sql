, credits AS (
    SELECT DISTINCT series_id, CAST(season AS INTEGER) AS season, CAST(episode_number AS INTEGER) AS episode_number,
           actor, character
    FROM kept_actors
), ids AS (
    SELECT actor, CAST(dense_rank() OVER (ORDER BY actor ASC NULLS FIRST) AS INTEGER) AS actor_id
    FROM (SELECT DISTINCT actor FROM kept_actors)
), dc AS (SELECT c.*, i.actor_id FROM credits c JOIN ids i ON c.actor IS NOT DISTINCT FROM i.actor)
SELECT f.series_id, f.season_id, f.episode_number, dc.actor_id, dc.actor, dc.character
FROM fact f LEFT JOIN dc ON dc.series_id = f.series_id AND dc.season = f.season_id AND dc.episode_number = f.episode_number
