SELECT first_name, last_name, sum(amount)::DECIMAL(28, 2) AS takings
FROM payment JOIN person ON person_id = staff_id AND role = 'staff'
GROUP BY person_id, first_name, last_name
