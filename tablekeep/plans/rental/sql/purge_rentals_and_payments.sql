WITH marked AS (
    SELECT coalesce(rental_date = '2017-03-15 10:00', false) AS of_trial, payment_date = '2017-03-15 10:05' AS on_time
    FROM payment LEFT JOIN rental USING (rental_id)
)
SELECT (SELECT count(*) FROM rental WHERE rental_date = '2017-03-15 10:00') AS rentals_deleted,
       count(*) FILTER (of_trial AND on_time) AS payments_deleted,
       (SELECT count(*) FROM rental WHERE rental_date <> '2017-03-15 10:00') AS rentals_kept,
       count(*) FILTER (NOT (of_trial AND on_time)) AS payments_kept,
       count(*) FILTER (of_trial AND NOT on_time) AS payments_stranded,
       count(*) FILTER (on_time AND NOT of_trial) AS payments_left_at_instant
FROM marked
