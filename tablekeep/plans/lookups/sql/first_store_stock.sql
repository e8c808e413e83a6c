SELECT inventory_id, film_id, store_id FROM inventory WHERE store_id = (SELECT min(store_id) FROM store)
