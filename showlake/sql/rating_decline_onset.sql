, s AS (
    SELECT series_id, season_id, CAST(sum(CAST(vote_average AS DECIMAL(18,6))) AS DOUBLE) / count(vote_average) AS mean_rating
    FROM fact GROUP BY series_id, season_id
), f AS (
    SELECT *, coalesce(mean_rating < lag(mean_rating) OVER (PARTITION BY series_id ORDER BY season_id), false) AS falls
    FROM s WHERE mean_rating IS NOT NULL
), p AS (
    SELECT series_id, max(CASE WHEN NOT falls THEN season_id END) AS peak_season_id, max(season_id) AS last_season_id,
           arg_max(mean_rating, season_id) AS last_mean_rating
    FROM f GROUP BY series_id
)
SELECT p.series_id, min(f.season_id) AS onset_season_id, p.peak_season_id, pk.mean_rating AS peak_mean_rating,
       p.last_season_id, p.last_mean_rating, pk.mean_rating - p.last_mean_rating AS total_drop,
       count(*) AS declining_seasons
FROM p JOIN f ON f.series_id = p.series_id AND f.season_id > p.peak_season_id
JOIN f pk ON pk.series_id = p.series_id AND pk.season_id = p.peak_season_id
WHERE p.peak_season_id < p.last_season_id
GROUP BY p.series_id, p.peak_season_id, pk.mean_rating, p.last_season_id, p.last_mean_rating
