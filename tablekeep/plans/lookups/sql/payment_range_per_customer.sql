SELECT customer_id, min(amount) AS smallest, max(amount) AS largest,
       min(payment_date) AS first_paid, max(payment_date) AS last_paid
FROM payment
GROUP BY customer_id
