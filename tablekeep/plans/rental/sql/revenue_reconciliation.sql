SELECT date_trunc('month', payment_date)::DATE AS payment_month,
       CASE WHEN payment.rental_id IS NULL THEN 'no_rental'
            WHEN rental.rental_id IS NULL THEN 'missing_rental'
            WHEN inventory.inventory_id IS NULL THEN 'missing_copy'
            WHEN store.store_id IS NULL THEN 'missing_store'
            WHEN person.store_id = store.store_id THEN 'own_store'
            ELSE 'other_store' END AS outcome,
       count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS amount_total
FROM payment
LEFT JOIN rental ON rental.rental_id = payment.rental_id
LEFT JOIN inventory ON inventory.inventory_id = rental.inventory_id
LEFT JOIN store ON store.store_id = inventory.store_id
LEFT JOIN person ON person.person_id = payment.staff_id
GROUP BY ALL
