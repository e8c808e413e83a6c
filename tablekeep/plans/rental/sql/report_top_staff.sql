WITH taken AS (
    SELECT payment.*, address || coalesce(' ' || address2, '') AS store_address
    FROM payment
    LEFT JOIN rental USING (rental_id)
    LEFT JOIN inventory USING (inventory_id)
    LEFT JOIN store USING (store_id)
    WHERE year(payment_date) = 2017
)
SELECT row_number() OVER (ORDER BY sum(amount) DESC, last_name, first_name, staff_id)::INT AS rank_no,
       staff_id, first_name, last_name, sum(amount)::DECIMAL(28, 2) AS revenue_2017,
       last(store_address ORDER BY payment_date, payment_id) FILTER (store_address IS NOT NULL) AS last_store_2017
FROM taken JOIN person ON person_id = staff_id AND role = 'staff'
GROUP BY staff_id, first_name, last_name
QUALIFY rank_no <= 3
ORDER BY rank_no
