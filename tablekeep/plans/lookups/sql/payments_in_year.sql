SELECT * FROM payment WHERE year(payment_date) = 2017
