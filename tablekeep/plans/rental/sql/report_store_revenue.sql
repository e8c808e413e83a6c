SELECT store_id, address || coalesce(' ' || address2, '') AS store_address, sum(amount)::DECIMAL(28, 2) AS revenue
FROM payment
JOIN rental USING (rental_id)
JOIN inventory USING (inventory_id)
JOIN store USING (store_id)
WHERE payment_date >= '2017-04-01'
GROUP BY ALL
ORDER BY revenue DESC, store_id
