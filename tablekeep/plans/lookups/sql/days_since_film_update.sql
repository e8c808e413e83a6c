SELECT film_id, DATE '2021-06-01' AS as_of, (as_of - last_update::DATE)::INT AS days_since_update FROM film
