SELECT rental_id, inventory_id, customer_id, rental_date,
       count(*) OVER alike AS holders, min(rental_id) OVER alike AS first_rental_id
FROM rental
WINDOW alike AS (PARTITION BY inventory_id, customer_id, rental_date)
QUALIFY holders > 1
