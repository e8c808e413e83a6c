SELECT payment_id::VARCHAR AS voucher, payment_date::DATE AS booking_day,
       replace(amount::VARCHAR, '.', '')::BIGINT AS cents
FROM payment
