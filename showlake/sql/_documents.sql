-- Shared steps over the landed documents (DuckDB dialect): deduplicated documents,
-- regular seasons, listed episodes with season totals and directors text, guest
-- credits, each series' newest snapshot, the typed fact and the date parameters.
WITH
series AS (SELECT DISTINCT series_id, run_date, number_of_seasons FROM series_docs),
seasons AS (SELECT DISTINCT series_id, season_number, run_date, episodes FROM season_docs),
details AS (SELECT DISTINCT series_id, season_number, episode_number, run_date, crew, guest_stars FROM episode_docs),
regular AS (
    SELECT s.series_id, s.season_number, s.run_date, s.episodes
    FROM seasons s JOIN series r ON r.series_id = s.series_id AND r.run_date = s.run_date
    WHERE s.season_number BETWEEN 1 AND r.number_of_seasons
),
listed AS (
    SELECT series_id, season_number AS season, e.episode_number AS episode_number, run_date,
           e.name AS title, e.vote_average AS vote_average, e.vote_count AS vote_count, e.air_date AS air_date
    FROM (SELECT series_id, season_number, run_date, unnest(episodes) AS e FROM regular)
),
season_totals AS (
    SELECT series_id, season, run_date, CAST(sum(vote_count) AS BIGINT) AS total_season_vote_count
    FROM listed GROUP BY series_id, season, run_date
),
history AS (
    SELECT l.series_id, l.season, l.episode_number, l.run_date, l.title, l.vote_average, l.vote_count, l.air_date,
           coalesce(array_to_string(list_transform(
               list_filter(d.crew, lambda c: c.job = 'Director' AND c.name IS NOT NULL), lambda c: c.name), ', '), '')
               AS directors,
           t.total_season_vote_count
    FROM listed l
    LEFT JOIN details d ON d.series_id = l.series_id AND d.season_number = l.season
        AND d.episode_number = l.episode_number AND d.run_date = l.run_date
    LEFT JOIN season_totals t ON t.series_id = l.series_id AND t.season = l.season AND t.run_date = l.run_date
),
actor_history AS (
    SELECT l.series_id, l.season, l.episode_number, l.run_date, g.name AS actor, g.character AS character
    FROM listed l
    JOIN details d ON d.series_id = l.series_id AND d.season_number = l.season
        AND d.episode_number = l.episode_number AND d.run_date = l.run_date,
    unnest(d.guest_stars) AS u(g)
),
latest AS (SELECT series_id, max(run_date) AS run_date FROM history GROUP BY series_id),
kept AS (SELECT h.* FROM history h JOIN latest USING (series_id, run_date)),
kept_actors AS (SELECT a.* FROM actor_history a JOIN latest USING (series_id, run_date)),
params AS (
    SELECT (SELECT max(run_date) FROM series_docs) AS refine_date,
           (SELECT run_date FROM (SELECT run_date, count(*) AS n FROM series GROUP BY run_date)
            ORDER BY n DESC, run_date LIMIT 1) AS busiest_date
),
typed AS (
    SELECT series_id, TRY_CAST(season AS INTEGER) AS season_id, TRY_CAST(episode_number AS INTEGER) AS episode_number,
           run_date, title, vote_average, TRY_CAST(vote_count AS INTEGER) AS vote_count,
           CASE WHEN regexp_full_match(air_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(air_date AS DATE) END
               AS air_date,
           directors, TRY_CAST(total_season_vote_count AS INTEGER) AS total_season_vote_count
    FROM history
),
fact AS (
    SELECT t.series_id, t.season_id, t.episode_number, t.title, t.vote_average, t.vote_count, t.air_date,
           t.directors, t.total_season_vote_count, (SELECT refine_date FROM params) AS processing_date
    FROM typed t JOIN latest USING (series_id, run_date)
),
bridge AS (
    SELECT DISTINCT series_id, season_id, episode_number, vote_average, trim(tok) AS director_name
    FROM (SELECT series_id, season_id, episode_number, vote_average, unnest(string_split(directors, ',')) AS tok FROM fact)
    WHERE trim(tok) <> ''
)
