SELECT TIMESTAMP '2017-04-01' AS cutoff,
       coalesce(sum(amount) FILTER (payment_date < DATE '2017-04-01'), 0)::DECIMAL(28, 2) AS taken_before,
       coalesce(sum(amount) FILTER (payment_date = DATE '2017-04-01'), 0)::DECIMAL(28, 2) AS taken_at,
       coalesce(sum(amount) FILTER (payment_date > DATE '2017-04-01'), 0)::DECIMAL(28, 2) AS taken_after
FROM payment
