SELECT customer_id, count(rental_id) AS rentals, count(payment_id) AS payments
FROM (SELECT customer_id, rental_id FROM rental UNION ALL BY NAME SELECT customer_id, payment_id FROM payment)
SEMI JOIN person ON person_id = customer_id AND role = 'customer'
GROUP BY customer_id
HAVING least(rentals, payments) >= 43
ORDER BY rentals * payments DESC, customer_id
