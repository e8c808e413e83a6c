SELECT film_id, title, length FROM film WHERE length >= 90 AND length <= 120
