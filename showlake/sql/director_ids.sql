, t AS (SELECT DISTINCT unnest(string_split(directors, ',')) AS director FROM fact)
SELECT director, CAST(dense_rank() OVER (ORDER BY director) AS INTEGER) AS director_id FROM t
