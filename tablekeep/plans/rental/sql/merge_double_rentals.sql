SELECT rental_id, min(rental_id) OVER (PARTITION BY inventory_id, customer_id, rental_date) AS first_rental_id
FROM rental
QUALIFY rental_id > first_rental_id
