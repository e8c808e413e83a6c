WITH offer AS (
    SELECT * FROM film_feed
    WHERE rental_rate IS NOT NULL AND rental_duration IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(title) ORDER BY feed_id DESC) = 1
)
SELECT film_id, feed_id, film.rental_rate AS old_rate, offer.rental_rate AS new_rate,
       film.rental_duration AS old_duration, offer.rental_duration AS new_duration,
       TIMESTAMP '2021-06-01' AS last_update
FROM film JOIN offer ON lower(film.title) = lower(offer.title)
WHERE old_rate <> new_rate OR old_duration <> new_duration
