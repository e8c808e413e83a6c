SELECT person_id, lower(first_name) AS first_name, upper(last_name) AS last_name FROM person
