, rated AS (
    SELECT series_id, season, episode_number, title, vote_average, vote_count
    FROM kept WHERE vote_average IS NOT NULL AND vote_count > 0
),
mean AS (SELECT CAST(sum(CAST(vote_average AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS c FROM rated),
weighted AS (SELECT rated.*, c + (vote_average - c) * (vote_count / (vote_count + 100.0::DOUBLE)) AS weighted_rating FROM rated, mean)
SELECT rank() OVER (ORDER BY weighted_rating DESC) AS rank, * FROM weighted
