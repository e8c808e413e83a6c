SELECT payment_id, rental_id, rental.customer_id, rental_date, amount,
       (epoch_us(payment_date) - epoch_us(rental_date)) // 1000000 AS wait_seconds
FROM payment JOIN rental USING (rental_id)
WHERE payment_date BETWEEN rental_date AND rental_date + INTERVAL 24 HOUR
