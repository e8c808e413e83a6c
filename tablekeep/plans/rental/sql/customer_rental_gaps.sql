SELECT customer_id, rental_date, count(*) AS rentals,
       lead(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) AS next_rental_date,
       coalesce((epoch_us(next_rental_date) - epoch_us(rental_date)) // 1000000, 0) AS gap_seconds
FROM rental
GROUP BY customer_id, rental_date
