WITH offered AS (
    SELECT lower(title) AS title_key, min(feed_id) AS first_feed_id FROM film_feed WHERE title IS NOT NULL GROUP BY ALL
), looked_up AS (
    SELECT *, (SELECT min(film_id) FROM film WHERE lower(title) = title_key) AS known_id FROM offered
)
SELECT title_key, first_feed_id,
       coalesce(known_id, (SELECT coalesce(max(film_id), 0) FROM film)
           + row_number() OVER (PARTITION BY known_id ORDER BY first_feed_id)) AS film_id,
       known_id IS NULL AS is_new
FROM looked_up
