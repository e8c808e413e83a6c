SELECT film_id, length // 60 AS hours, length - 60 * hours AS minutes, 2021 - release_year AS age,
       replacement_cost * power(0.9, age) AS book_value
FROM film
