SELECT payment_id, rental_id, amount, payment_date,
       min(payment_id) OVER (PARTITION BY rental_id, payment_date) AS kept_payment_id
FROM payment
WHERE rental_id IS NOT NULL
QUALIFY payment_id > kept_payment_id
