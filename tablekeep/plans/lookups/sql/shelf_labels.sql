SELECT film_id, title || ' (' || release_year || ')' AS label FROM film
