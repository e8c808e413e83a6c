SELECT person_id, last_name || ', ' || first_name || coalesce(', ' || email, '') AS contact FROM person
