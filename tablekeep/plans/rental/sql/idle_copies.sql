WITH busy AS (SELECT * FROM inventory
    SEMI JOIN (SELECT * FROM rental WHERE year(rental_date) = 2020) USING (inventory_id))
SELECT inventory_id, film_id, store_id,
       (SELECT max(rental_date) FROM rental
        WHERE inventory_id = inventory.inventory_id AND year(rental_date) < 2020) AS last_rental_date,
       EXISTS (FROM busy WHERE film_id = inventory.film_id AND store_id <> inventory.store_id) AS rented_elsewhere
FROM inventory ANTI JOIN busy USING (inventory_id)
