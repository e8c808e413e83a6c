SELECT (SELECT coalesce(max(inventory_id), 0) FROM inventory) + row_number() OVER (ORDER BY film_id) AS inventory_id,
       film_id, store_id, TIMESTAMP '2021-06-01' AS last_update
FROM (
    SELECT film_id, (SELECT min(store_id) FROM store) AS store_id FROM film SEMI JOIN film_feed USING (title)
    EXCEPT
    SELECT film_id, store_id FROM inventory
)
WHERE store_id IS NOT NULL
