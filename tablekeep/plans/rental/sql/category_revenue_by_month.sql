WITH grid AS (
    SELECT store_id, unnest((
        SELECT generate_series(date_trunc('month', min(payment_date)), max(payment_date), INTERVAL 1 MONTH) FROM payment
    ))::DATE AS payment_month
    FROM store
), taken AS (
    SELECT store_id, date_trunc('month', payment_date)::DATE AS payment_month, amount,
           [lower(name) FOR name IN categories] AS names
    FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)
)
SELECT store_id, payment_month,
       coalesce(sum(amount) FILTER (list_contains(names, 'drama')), 0)::DECIMAL(28, 2) AS drama_revenue,
       coalesce(sum(amount) FILTER (list_contains(names, 'travel')), 0)::DECIMAL(28, 2) AS travel_revenue,
       coalesce(sum(amount) FILTER (list_contains(names, 'documentary')), 0)::DECIMAL(28, 2) AS documentary_revenue,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue
FROM grid LEFT JOIN taken USING (store_id, payment_month)
GROUP BY ALL
