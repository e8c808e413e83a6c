SELECT film_id, title, rating FROM film WHERE rating = 'G' OR rating = 'PG'
