SELECT rental_id, rental_date + to_days(rental_duration) AS due_date
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
