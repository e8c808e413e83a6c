SELECT person_id AS customer_id, first_name, last_name,
       (SELECT count(*) FROM payment WHERE payment.customer_id = person_id) AS payments,
       (SELECT sum(amount) FROM payment WHERE payment.customer_id = person_id)::DECIMAL(28, 2) AS spent,
       (SELECT max(payment_date) FROM payment WHERE payment.customer_id = person_id) AS last_paid
FROM person
WHERE role = 'customer'
