SELECT film_id, title, count(DISTINCT inventory_id) AS copies, count(DISTINCT rental_id) AS number_of_rentals,
       max(rental_date) AS last_rental_date, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       revenue::DOUBLE / nullif((SELECT sum(amount) FROM payment), 0)::DOUBLE AS revenue_share
FROM film
LEFT JOIN inventory USING (film_id)
LEFT JOIN rental USING (inventory_id)
LEFT JOIN payment USING (rental_id)
GROUP BY film_id, title
