SELECT payment.* REPLACE (if(return_date < rental_date, NULL, rental_id) AS rental_id)
FROM payment LEFT JOIN rental USING (rental_id)
