SELECT payment.staff_id, year(payment_date)::INT AS payment_year, count(*) AS payments,
       sum(amount)::DECIMAL(28, 2) AS revenue,
       last(payment_id ORDER BY payment_date, payment_id) FILTER (store_id IS NOT NULL) AS last_payment_id,
       last(store_id ORDER BY payment_date, payment_id) FILTER (store_id IS NOT NULL) AS last_store_id
FROM payment LEFT JOIN rental USING (rental_id) LEFT JOIN inventory USING (inventory_id)
GROUP BY ALL
