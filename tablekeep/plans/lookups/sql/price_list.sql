SELECT film_id, title, rental_rate AS price, rental_duration AS days,
       rental_rate / nullif(rental_duration, 0) AS price_per_day
FROM film
