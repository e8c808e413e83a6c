SELECT person_id AS customer_id, rental_id, rental_date, return_date, inventory.store_id, title
FROM person
LEFT JOIN rental ON rental.customer_id = person_id AND year(rental_date) = 2017
LEFT JOIN inventory USING (inventory_id)
LEFT JOIN film USING (film_id)
WHERE role = 'customer'
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY rental_date DESC, rental_id DESC) = 1
