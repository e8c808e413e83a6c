WITH wanted AS (
    SELECT min(inventory_id) AS inventory_id, rental_duration, rental_rate,
           (SELECT min(person_id) FROM person
            WHERE role = 'customer' AND first_name = 'Counter' AND last_name = 'Guest') AS customer_id,
           (SELECT min(person_id) FROM person
            WHERE role = 'staff' AND person.store_id = (SELECT min(store_id) FROM store)) AS staff_id
    FROM film JOIN inventory USING (film_id)
    WHERE store_id = (SELECT min(store_id) FROM store) AND title IN (SELECT title FROM film_feed)
    GROUP BY film_id, rental_duration, rental_rate
), unpaid AS (
    SELECT wanted.*, rental_id AS stored_rental_id
    FROM wanted
    LEFT JOIN (SELECT * FROM rental WHERE rental_date = '2017-03-15 10:00') USING (inventory_id, customer_id)
    ANTI JOIN (SELECT * FROM payment WHERE payment_date = '2017-03-15 10:05') USING (rental_id)
    WHERE wanted.customer_id IS NOT NULL AND wanted.staff_id IS NOT NULL
), rented AS (
    SELECT *, coalesce(
        stored_rental_id,
        greatest((SELECT max(rental_id) FROM rental), (SELECT max(rental_id) FROM payment), 0)
            + row_number() OVER (PARTITION BY stored_rental_id ORDER BY inventory_id)
    ) AS rental_id
    FROM unpaid
)
SELECT inventory_id, stored_rental_id,
       if(stored_rental_id IS NULL, TIMESTAMP '2017-03-15 10:00:00' + to_days(rental_duration), NULL) AS return_date,
       customer_id, staff_id, rental_rate AS amount, TIMESTAMP '2017-03-15 10:05:00' AS payment_date, rental_id,
       (SELECT coalesce(max(payment_id), 0) FROM payment) + row_number() OVER (ORDER BY rental_id) AS payment_id
FROM rented
