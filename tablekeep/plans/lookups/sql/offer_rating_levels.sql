SELECT DISTINCT feed_id, rating, enum_code(rating::ENUM('G', 'PG', 'PG-13', 'R', 'NC-17'))::INT + 1 AS rating_level
FROM film_feed
WHERE title IS NOT NULL AND rental_duration IS NOT NULL AND rental_rate IS NOT NULL
  AND coalesce(rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17'), true)
