WITH named AS (FROM person WHERE (role, first_name, last_name) = ('customer', 'Counter', 'Guest'))
SELECT *, count(*) OVER (PARTITION BY table_name) AS rows_found
FROM (
    SELECT 'person' AS table_name, person_id AS row_id, person_id AS customer_id, first_name, last_name, email, address_id
    FROM named
    UNION ALL BY NAME
    SELECT 'rental' AS table_name, rental_id AS row_id, customer_id, rental_id, inventory_id, rental_date, return_date
    FROM rental JOIN named ON person_id = customer_id
    WHERE rental_date = TIMESTAMP '2017-03-15 10:00:00'
    UNION ALL BY NAME
    SELECT 'payment' AS table_name, payment_id AS row_id, customer_id, rental_id, amount, payment_date
    FROM payment
    WHERE payment_date = TIMESTAMP '2017-03-15 10:05:00'
)
