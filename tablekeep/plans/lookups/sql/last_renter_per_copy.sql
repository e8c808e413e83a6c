SELECT inventory_id, rental_id, customer_id, rental_date
FROM inventory LEFT JOIN (SELECT * FROM rental WHERE year(rental_date) = 2020) USING (inventory_id)
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1
