WITH RECURSIVE centre AS (
    SELECT actor_id FROM film_actor GROUP BY actor_id ORDER BY count(DISTINCT film_id) DESC, actor_id LIMIT 1
), reached (actor_id, distance) USING KEY (actor_id) AS (
    SELECT actor_id, 0 FROM centre
    UNION ALL
    SELECT DISTINCT costar.actor_id, reached.distance + 1
    FROM reached
    JOIN film_actor own ON own.actor_id = reached.actor_id
    JOIN film_actor costar ON costar.film_id = own.film_id
    WHERE costar.actor_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT DISTINCT actor_id, (SELECT actor_id FROM centre) AS centre_actor_id, distance
FROM film_actor LEFT JOIN reached USING (actor_id)
