SELECT payment.* FROM payment JOIN rental USING (rental_id) WHERE rental_date = '2017-03-15 10:00'
