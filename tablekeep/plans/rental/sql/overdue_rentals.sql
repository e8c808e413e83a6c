SELECT rental_id, customer_id, store_id, rental_date + to_days(rental_duration) AS due_date,
       return_date IS NULL AS still_out,
       (epoch_us(coalesce(return_date, '2021-06-01')) - epoch_us(due_date) - 1) // 86400000000 + 1 AS days_late
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE coalesce(return_date, '2021-06-01') > due_date
