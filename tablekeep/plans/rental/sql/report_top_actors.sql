WITH recent AS (
    SELECT DISTINCT actor_id, film_id FROM film_actor JOIN film USING (film_id) WHERE release_year > 2015
)
SELECT row_number() OVER (ORDER BY count(*) DESC, last_name, first_name, actor_id)::INT AS rank_no,
       actor_id, first_name, last_name, count(*) AS number_of_movies
FROM recent JOIN person ON person_id = actor_id AND role = 'actor'
GROUP BY actor_id, first_name, last_name
QUALIFY rank_no <= 5
ORDER BY rank_no
