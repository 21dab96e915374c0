, a AS (SELECT DISTINCT actor FROM kept_actors)
SELECT actor, CAST(dense_rank() OVER (ORDER BY actor ASC NULLS FIRST) AS INTEGER) AS actor_id FROM a
