SELECT person_id AS customer_id, first_name, last_name
FROM person
WHERE role = 'customer' AND NOT EXISTS (FROM rental WHERE rental.customer_id = person_id)
