SELECT person_id AS customer_id, first_name, last_name, last_update
FROM person
WHERE role = 'customer'
ORDER BY last_update DESC NULLS FIRST, last_name, first_name, person_id
