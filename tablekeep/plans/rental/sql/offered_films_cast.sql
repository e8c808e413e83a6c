SELECT title, first_name, last_name
FROM film
SEMI JOIN film_feed USING (title)
JOIN film_actor USING (film_id)
JOIN person ON person_id = actor_id AND role = 'actor'
ORDER BY title, last_name, first_name
