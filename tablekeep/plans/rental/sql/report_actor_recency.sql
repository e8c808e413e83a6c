SELECT DISTINCT ON (actor_id)
       actor_id, first_name, last_name,
       max(release_year) OVER (PARTITION BY actor_id) AS last_release_year,
       2021 - last_release_year AS years_since_last_movie
FROM film_actor
JOIN film USING (film_id)
JOIN person ON person_id = actor_id AND role = 'actor'
ORDER BY years_since_last_movie DESC NULLS FIRST, last_name, first_name, actor_id
