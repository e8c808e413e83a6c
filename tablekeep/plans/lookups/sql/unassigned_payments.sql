SELECT payment_id, amount, min(person_id) AS book_to
FROM payment LEFT JOIN person ON role = 'customer' AND first_name = 'Counter' AND last_name = 'Guest'
WHERE rental_id IS NULL
GROUP BY payment_id, amount
