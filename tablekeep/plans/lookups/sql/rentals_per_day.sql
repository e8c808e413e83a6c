SELECT rental_day, count(rental_id) AS rentals
FROM (
    SELECT unnest(generate_series(min(rental_date)::DATE, max(rental_date), INTERVAL 1 DAY))::DATE AS rental_day
    FROM rental
)
LEFT JOIN rental ON rental_date::DATE = rental_day
GROUP BY rental_day
