SELECT film_id, count(*) AS renters
FROM (SELECT DISTINCT film_id, customer_id FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id))
GROUP BY film_id
