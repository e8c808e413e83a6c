SELECT unnest(['store', 'inventory', 'rental', 'payment']) AS table_name,
       unnest([count(DISTINCT store_id), count(DISTINCT inventory_id), count(DISTINCT rental_id), count(payment_id)])
           AS rows_removed
FROM store
LEFT JOIN inventory USING (store_id)
LEFT JOIN rental USING (inventory_id)
LEFT JOIN payment USING (rental_id)
WHERE store_id NOT IN (SELECT store_id
    FROM inventory JOIN rental USING (inventory_id) WHERE rental_date >= '2017-04-01')
