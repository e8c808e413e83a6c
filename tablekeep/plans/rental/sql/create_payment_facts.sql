SELECT payment_id, payment.customer_id, amount, payment_date, year(payment_date)::INT AS payment_year,
       rental_date, film_id, store_id, title
FROM payment
LEFT JOIN rental USING (rental_id)
LEFT JOIN inventory USING (inventory_id)
LEFT JOIN film USING (film_id)
