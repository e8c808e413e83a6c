SELECT DISTINCT feed_id, title, description, rental_rate
FROM film_feed
QUALIFY title IS NULL OR feed_id = min(feed_id) OVER (PARTITION BY title)
