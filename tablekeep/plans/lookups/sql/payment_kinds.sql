SELECT payment_id, ['refund', 'waived', 'charge'][sign(amount)::INT + 2] AS kind,
       if(rental_id IS NULL, 'no rental', NULL) AS remark
FROM payment
