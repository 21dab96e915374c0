SELECT DISTINCT series_id, season, episode_number, run_date,
       nullif(trim(actor, ' '), '') AS actor, nullif(trim(character, ' '), '') AS character
FROM actor_history
WHERE series_id IS NOT NULL AND season IS NOT NULL AND episode_number IS NOT NULL AND run_date IS NOT NULL
