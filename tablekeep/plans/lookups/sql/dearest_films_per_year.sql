SELECT release_year, rental_rate, film_id, title
FROM film
WHERE release_year IS NOT NULL
QUALIFY rank() OVER (PARTITION BY release_year ORDER BY rental_rate DESC) = 1
