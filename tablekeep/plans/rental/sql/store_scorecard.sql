WITH rented AS (SELECT * FROM rental JOIN inventory USING (inventory_id)),
recent AS (SELECT * FROM rented WHERE rental_date >= '2017-04-01'),
taken AS (SELECT * FROM payment JOIN rented USING (rental_id) WHERE payment_date >= '2017-04-01')
SELECT store_id,
       (SELECT count(*) FROM inventory WHERE store_id = store.store_id) AS copies,
       (SELECT count(DISTINCT film_id) FROM inventory WHERE store_id = store.store_id) AS films,
       (SELECT count(*) FROM person WHERE role = 'staff' AND store_id = store.store_id) AS staff_count,
       (SELECT count(*) FROM recent WHERE store_id = store.store_id) AS rentals,
       (SELECT count(DISTINCT customer_id) FROM recent WHERE store_id = store.store_id) AS customers,
       (SELECT coalesce(sum(amount), 0) FROM taken WHERE store_id = store.store_id)::DECIMAL(28, 2) AS revenue,
       (SELECT max(payment_date) FROM taken WHERE store_id = store.store_id) AS last_payment_date
FROM store
