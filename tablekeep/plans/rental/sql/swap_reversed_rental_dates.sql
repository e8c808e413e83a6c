SELECT * REPLACE (return_date AS rental_date, rental_date AS return_date, TIMESTAMP '2021-06-01' AS last_update)
FROM rental
WHERE rental.return_date < rental.rental_date
