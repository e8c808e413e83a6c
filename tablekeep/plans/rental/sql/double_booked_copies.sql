SELECT a.rental_id AS first_rental_id, b.rental_id AS second_rental_id, inventory_id,
       greatest(a.rental_date, b.rental_date) AS overlap_start, least(a.return_date, b.return_date) AS overlap_end,
       a.customer_id = b.customer_id AS same_customer
FROM rental a JOIN rental b USING (inventory_id)
WHERE a.rental_id < b.rental_id AND a.return_date IS NOT NULL AND b.return_date IS NOT NULL
  AND overlap_start < overlap_end
