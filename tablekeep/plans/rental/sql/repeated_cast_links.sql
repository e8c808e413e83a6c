SELECT * FROM film_actor QUALIFY count(*) OVER (PARTITION BY actor_id, film_id) > 1
