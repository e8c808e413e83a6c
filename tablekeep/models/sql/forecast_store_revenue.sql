WITH monthly AS (
    SELECT store_id, date_trunc('month', payment_date) AS month, sum(amount) AS revenue
    FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
    GROUP BY ALL
), series AS (
    SELECT store_id, month, coalesce(revenue, 0) AS y, row_number() OVER (PARTITION BY store_id ORDER BY month) - 1 AS x
    FROM (
        SELECT store_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM monthly GROUP BY store_id
    )
    LEFT JOIN monthly USING (store_id, month)
)
SELECT store_id, count(*)::INT AS months, if(months > 1, regr_slope(y, x), 0) AS slope,
       if(months > 1, regr_intercept(y, x), avg(y)) AS intercept,
       (max(month) + INTERVAL 1 MONTH)::DATE AS forecast_month, intercept + slope * months AS forecast
FROM series
GROUP BY store_id
