SELECT DISTINCT film_feed.title AS offered_as, film_id
FROM film_feed JOIN film ON lower(film.title) = lower(film_feed.title)
