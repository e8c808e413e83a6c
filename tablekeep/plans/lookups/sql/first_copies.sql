SELECT * FROM inventory QUALIFY inventory_id = min(inventory_id) OVER (PARTITION BY film_id, store_id)
