SELECT TIMESTAMP '2017-03-15 10:00:00' AS rented_at, TIMESTAMP '2017-03-15 10:05:00' AS paid_at,
       (SELECT count(*) FROM rental WHERE rental_date = rented_at) AS rentals,
       (SELECT count(*) FROM payment WHERE payment_date = paid_at) AS payments
