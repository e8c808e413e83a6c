SELECT row_number() OVER (
           ORDER BY release_year DESC NULLS FIRST, rating NULLS LAST, rental_rate DESC, title, film_id
       ) AS line_no,
       film_id, title, release_year, rating, rental_rate
FROM film
