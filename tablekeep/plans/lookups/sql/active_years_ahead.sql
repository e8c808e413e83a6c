WITH active AS (
    SELECT DISTINCT actor_id, release_year FROM film_actor JOIN film USING (film_id) WHERE release_year IS NOT NULL
)
SELECT active.*, count(later.release_year) AS later_years, max(later.release_year) AS last_later_year
FROM active LEFT JOIN active later ON later.actor_id = active.actor_id AND later.release_year > active.release_year
GROUP BY ALL
