, kept_details AS (
    SELECT k.series_id, k.season, k.episode_number, d.crew, d.guest_stars
    FROM kept k JOIN details d ON d.series_id = k.series_id AND d.season_number = k.season
        AND d.episode_number = k.episode_number AND d.run_date = k.run_date
),
credits AS (
    SELECT series_id, season, episode_number, true AS directed, c.name AS name FROM kept_details, unnest(crew) AS u(c) WHERE c.job = 'Director'
    UNION ALL
    SELECT series_id, season, episode_number, false, g.name FROM kept_details, unnest(guest_stars) AS u(g)
),
people AS (
    SELECT *, nfc_normalize(trim(regexp_replace(name, '[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS person
    FROM credits
)
SELECT person,
       count(DISTINCT (series_id, season, episode_number)) FILTER (directed) AS directed_episodes,
       count(DISTINCT (series_id, season, episode_number)) FILTER (NOT directed) AS guest_episodes,
       count(DISTINCT series_id) AS series, count(DISTINCT name) AS spellings
FROM people WHERE person <> '' GROUP BY person
