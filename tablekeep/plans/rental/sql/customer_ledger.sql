WITH entries AS (
    SELECT 'rental' AS entry_kind, rental_id AS entry_id, customer_id, rental_date AS entry_time,
           coalesce(rental_rate, 0)::DECIMAL(18, 2) AS amount
    FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
    UNION ALL
    SELECT 'payment', payment_id, customer_id, payment_date, -amount FROM payment
)
SELECT *, row_number() OVER lines AS line_no, (sum(amount) OVER lines)::DECIMAL(28, 2) AS balance
FROM entries
WINDOW lines AS (PARTITION BY customer_id ORDER BY entry_time, entry_kind DESC, entry_id)
