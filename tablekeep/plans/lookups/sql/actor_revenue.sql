SELECT actor_id, first_name, last_name, sum(amount)::DECIMAL(28, 2) AS revenue
FROM payment
JOIN rental USING (rental_id)
JOIN inventory USING (inventory_id)
JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) USING (film_id)
JOIN person ON person_id = actor_id AND role = 'actor'
GROUP BY ALL
