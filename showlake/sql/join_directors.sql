, t AS (SELECT DISTINCT unnest(string_split(directors, ',')) AS director FROM fact),
dd AS (SELECT CAST(dense_rank() OVER (ORDER BY director) AS INTEGER) AS director_id, director AS director_name FROM t)
SELECT f.series_id, f.season_id, f.episode_number, f.directors, dd.director_id, dd.director_name
FROM fact f LEFT JOIN dd ON f.directors = dd.director_name
