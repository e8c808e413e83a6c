SELECT person_id AS customer_id, 'Test' AS first_name, 'Renter' AS last_name,
       'test.renter@renters.example' AS email, (SELECT min(address_id) FROM store) AS address_id,
       TIMESTAMP '2021-06-01' AS last_update,
       (SELECT count(*) FROM rental WHERE rental.customer_id = person_id) AS rentals,
       (SELECT count(*) FROM payment WHERE payment.customer_id = person_id) AS payments
FROM person
WHERE role = 'customer' AND least(rentals, payments) >= 43
QUALIFY row_number() OVER (ORDER BY rentals * payments DESC, person_id) = 1
