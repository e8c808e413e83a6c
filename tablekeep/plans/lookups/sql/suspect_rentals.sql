SELECT rental_id, rental_date, return_date
FROM rental WHERE coalesce(return_date < rental_date, rental_date < '2020-01-01')
