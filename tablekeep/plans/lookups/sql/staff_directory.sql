SELECT person_id AS staff_id, first_name, last_name, store_id, address || coalesce(' ' || address2, '') AS store_address
FROM person LEFT JOIN store USING (store_id)
WHERE role = 'staff'
