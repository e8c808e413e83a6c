SELECT store_id, year(rental_date)::INT AS rental_year,
       row_number() OVER (PARTITION BY store_id, rental_year ORDER BY count(*) DESC, title, film_id)::INT AS rank_no,
       film_id, title, count(*) AS number_of_rentals
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
GROUP BY store_id, rental_year, film_id, title
QUALIFY rank_no <= 5
