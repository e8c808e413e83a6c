SELECT film_id, title, rental_duration, rental_rate
FROM film
WHERE (rental_duration, rental_rate) IN ((3, 0.99), (5, 0.99), (6, 2.99))
