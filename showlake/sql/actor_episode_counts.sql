, credits AS (
    SELECT DISTINCT series_id, CAST(season AS INTEGER) AS season, CAST(episode_number AS INTEGER) AS episode_number,
           actor, character
    FROM kept_actors
)
SELECT actor, count(DISTINCT (series_id, season, episode_number)) AS episodes, count(DISTINCT series_id) AS series,
       count(DISTINCT character) AS characters
FROM credits WHERE actor IS NOT NULL GROUP BY actor
