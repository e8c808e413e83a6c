WITH played AS (SELECT DISTINCT actor_id, film_id, release_year FROM film_actor JOIN film USING (film_id))
SELECT a.actor_id AS first_actor_id, b.actor_id AS second_actor_id, count(*) AS shared_films,
       min(a.release_year) AS first_year, max(a.release_year) AS last_year
FROM played a JOIN played b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY ALL
HAVING count(*) >= 2
