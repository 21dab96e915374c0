SELECT k.series_id, k.season, k.episode_number, k.run_date AS processing_date, v.column_name, v.value
FROM kept k, LATERAL (VALUES
    ('season', CAST(k.season AS VARCHAR), TRY_CAST(k.season AS INTEGER) IS NULL),
    ('episode_number', CAST(k.episode_number AS VARCHAR), TRY_CAST(k.episode_number AS INTEGER) IS NULL),
    ('vote_count', CAST(k.vote_count AS VARCHAR), TRY_CAST(k.vote_count AS INTEGER) IS NULL),
    ('total_season_vote_count', CAST(k.total_season_vote_count AS VARCHAR), TRY_CAST(k.total_season_vote_count AS INTEGER) IS NULL),
    ('air_date', k.air_date, NOT regexp_full_match(k.air_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(k.air_date AS DATE) IS NULL)
) AS v(column_name, value, lost)
WHERE v.value IS NOT NULL AND v.lost
