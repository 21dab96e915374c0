, expected AS (SELECT series_id, run_date, unnest(generate_series(1, number_of_seasons)) AS season FROM series WHERE number_of_seasons >= 1),
missing AS (
    SELECT series_id, run_date, season, season - row_number() OVER (PARTITION BY series_id, run_date ORDER BY season) AS stretch
    FROM expected e
    WHERE NOT EXISTS (FROM season_docs s WHERE s.series_id = e.series_id AND s.run_date = e.run_date AND s.season_number = e.season)
)
SELECT series_id, run_date, min(season) AS first_season, max(season) AS last_season,
       EXISTS (FROM latest l WHERE l.series_id = m.series_id AND l.run_date = m.run_date) AS in_star
FROM missing m GROUP BY series_id, run_date, stretch
