WITH active AS (SELECT DISTINCT actor_id, release_year FROM film_actor JOIN film USING (film_id))
SELECT active.*, later.release_year AS next_year
FROM active ASOF JOIN active later ON later.actor_id = active.actor_id AND later.release_year > active.release_year
