SELECT 'film' AS table_name, film_id AS row_id, 'rating_unknown' AS rule_name
FROM film WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
UNION ALL SELECT 'film', film_id, 'period_not_positive' FROM film WHERE rental_duration <= 0
UNION ALL SELECT 'rental', rental_id, 'returned_before_start' FROM rental WHERE return_date < rental_date
