WITH named AS (
    SELECT DISTINCT title, entry.first_name, entry.last_name
    FROM (SELECT title, unnest(actors) AS entry FROM film_feed)
    WHERE entry.first_name IS NOT NULL AND entry.last_name IS NOT NULL
), actor AS (SELECT * FROM person WHERE role = 'actor')
SELECT title,
       (SELECT count(*) FROM film WHERE film.title = fed.title) AS films,
       (SELECT count(*) FROM film JOIN film_actor USING (film_id) JOIN actor ON person_id = actor_id
        WHERE film.title = fed.title) AS cast_links,
       (SELECT count(*) FROM film JOIN inventory USING (film_id) WHERE film.title = fed.title) AS copies,
       (SELECT count(*) FROM named WHERE named.title = fed.title) AS actors_expected,
       (SELECT count(*) FROM named SEMI JOIN actor USING (first_name, last_name)
        WHERE named.title = fed.title) AS actors_found
FROM (SELECT DISTINCT title FROM film_feed WHERE title IS NOT NULL) fed
