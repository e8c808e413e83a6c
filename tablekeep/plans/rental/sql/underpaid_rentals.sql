SELECT rental_id, rental.customer_id, film_id, rental_rate AS price, count(payment_id) AS payments,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid, (price - paid)::DECIMAL(28, 2) AS owed
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
LEFT JOIN payment USING (rental_id)
GROUP BY rental_id, rental.customer_id, film_id, rental_rate
HAVING paid < price
