WITH ages (code, age) AS (VALUES ('G', '0+'), ('PG', '10+'), ('PG-13', '13+'), ('R', '17+'), ('NC-17', '18+'))
SELECT row_number() OVER (ORDER BY count(*) DESC, title, film_id)::INT AS rank_no,
       film_id, title, count(*) AS number_of_rentals, age AS expected_audience_age
FROM rental
JOIN inventory USING (inventory_id)
JOIN film USING (film_id)
LEFT JOIN ages ON code = upper(rating)
GROUP BY film_id, title, age
QUALIFY rank_no <= 5
ORDER BY rank_no
