SELECT store_id, person_id AS staff_id, first_name, last_name
FROM person
WHERE role = 'staff' AND store_id IS NOT NULL
QUALIFY row_number() OVER (ORDER BY store_id, person_id) = 1
