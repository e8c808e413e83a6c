-- Among doubles the first to arrive is loaded, which is the lowest id if files arrive in order.
SELECT rental_id, payment_date, payment_id, customer_id, staff_id, amount
FROM payment
WHERE rental_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rental_id, payment_date ORDER BY payment_id) = 1
