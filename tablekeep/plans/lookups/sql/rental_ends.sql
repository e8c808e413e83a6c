SELECT rental_id, rental_date, if(return_date IS NULL, TIMESTAMP '2021-06-01', return_date) AS charged_until FROM rental
