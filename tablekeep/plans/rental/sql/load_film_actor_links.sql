SELECT *, TIMESTAMP '2021-06-01' AS last_update
FROM (
    SELECT person_id AS actor_id, film_id
    FROM (SELECT title, unnest(actors) AS entry FROM film_feed) fed
    JOIN film ON lower(film.title) = lower(fed.title)
    JOIN person ON role = 'actor'
     AND lower(first_name) = lower(entry.first_name) AND lower(last_name) = lower(entry.last_name)
    EXCEPT
    SELECT actor_id, film_id FROM film_actor
)
