SELECT staff_id, sum(amount)::DECIMAL(28, 2) AS takings
FROM payment
WHERE year(payment_date) = 2017
GROUP BY staff_id
QUALIFY sum(amount) * count(*) OVER () > sum(sum(amount)) OVER ()
