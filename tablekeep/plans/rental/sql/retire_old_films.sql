SELECT film_id, title, count(inventory_id) AS blocking_copies, blocking_copies = 0 AS deleted
FROM film LEFT JOIN inventory USING (film_id)
WHERE release_year < 2000
GROUP BY film_id, title
