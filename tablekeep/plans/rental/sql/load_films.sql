WITH english AS (SELECT min(language_id) AS id FROM film WHERE language_name = 'English')
SELECT feed_id, (SELECT max(film_id) FROM film) + row_number() OVER (ORDER BY feed_id) AS film_id,
       title, release_year, rental_rate, rental_duration,
       (SELECT id FROM english) AS language_id, TIMESTAMP '2021-06-01' AS last_update
FROM (SELECT DISTINCT * FROM film_feed)
WHERE title IS NOT NULL AND rental_duration IS NOT NULL AND rental_rate IS NOT NULL
  AND coalesce(rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17'), true)
  AND lower(title) NOT IN (SELECT lower(title) FROM film)
  AND (SELECT id FROM english) IS NOT NULL
