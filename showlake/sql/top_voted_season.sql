, s AS (
    SELECT series_id, season_id, CAST(sum(vote_count) AS BIGINT) AS total_votes FROM fact GROUP BY series_id, season_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY total_votes DESC, season_id) AS rn,
           sum(total_votes) OVER (PARTITION BY series_id) AS all_votes
    FROM s WHERE total_votes IS NOT NULL
)
SELECT series_id, season_id, total_votes,
       CASE WHEN all_votes <> 0 THEN CAST(total_votes AS DOUBLE) / CAST(all_votes AS DOUBLE) END AS share
FROM ranked WHERE rn = 1
