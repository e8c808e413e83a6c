WITH tied AS (
    SELECT *, row_number() OVER (PARTITION BY staff_id, year(payment_date) ORDER BY payment_date DESC, payment_id DESC)
           AS place
    FROM payment
    QUALIFY rank() OVER (PARTITION BY staff_id, year(payment_date) ORDER BY payment_date DESC) = 1
)
SELECT payment_id, tied.staff_id, year(payment_date)::INT AS payment_year, payment_date, amount,
       place = 1 AS is_last, store_id
FROM tied LEFT JOIN rental USING (rental_id) LEFT JOIN inventory USING (inventory_id)
