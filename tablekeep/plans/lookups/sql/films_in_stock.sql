SELECT film_id, title FROM film WHERE EXISTS (FROM inventory WHERE inventory.film_id = film.film_id)
