SELECT 'film' AS table_name, 'rating_unknown' AS rule_name,
       NOT EXISTS (FROM film WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) AS attached
UNION ALL SELECT 'film', 'period_not_positive', NOT EXISTS (FROM film WHERE rental_duration <= 0)
UNION ALL SELECT 'rental', 'returned_before_start', NOT EXISTS (FROM rental WHERE return_date < rental_date)
