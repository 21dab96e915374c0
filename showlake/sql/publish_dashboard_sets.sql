, ratings AS (
    SELECT series_id, season_id, director_name, count(*) AS episodes, CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS mean_rating
    FROM bridge GROUP BY series_id, season_id, director_name
)
SELECT series_id, name AS series_name, season_id,
       CAST(row_number() OVER (PARTITION BY series_id, season_id ORDER BY mean_rating DESC NULLS LAST, episodes DESC, director_name) AS INTEGER) AS rank,
       director_name, episodes, mean_rating
FROM ratings LEFT JOIN (
    SELECT DISTINCT d.series_id, d.name FROM series_docs d JOIN latest l ON l.series_id = d.series_id AND l.run_date = d.run_date
) USING (series_id)
