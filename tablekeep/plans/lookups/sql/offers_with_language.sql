SELECT DISTINCT feed_id, title, (SELECT min(language_id) FROM film WHERE language_name = 'English') AS language_id
FROM film_feed
WHERE 'English' IN (SELECT language_name FROM film)
