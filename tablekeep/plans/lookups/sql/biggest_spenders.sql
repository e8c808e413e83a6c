SELECT row_number() OVER (ORDER BY sum(amount) DESC, last_name, first_name, customer_id)::INT AS rank_no,
       customer_id, first_name, last_name, sum(amount)::DECIMAL(28, 2) AS spent
FROM payment JOIN person ON person_id = customer_id AND role = 'customer'
GROUP BY customer_id, first_name, last_name
QUALIFY rank_no <= 10
ORDER BY rank_no
