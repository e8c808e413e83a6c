WITH marked AS (SELECT *, coalesce(return_date < '2017-01-01', false) AS deleted FROM rental)
SELECT date_trunc('month', rental_date)::DATE AS rental_month,
       count(DISTINCT rental_id) FILTER (deleted) AS rentals_deleted,
       count(DISTINCT rental_id) FILTER (NOT deleted) AS rentals_kept,
       count(payment_id) FILTER (deleted) AS payments_deleted,
       coalesce(sum(amount) FILTER (deleted), 0)::DECIMAL(28, 2) AS amount_deleted
FROM marked LEFT JOIN payment USING (rental_id)
GROUP BY ALL
