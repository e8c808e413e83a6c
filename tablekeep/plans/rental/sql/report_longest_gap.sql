WITH played AS (SELECT actor_id, release_year FROM film_actor JOIN film USING (film_id))
SELECT played.actor_id, first_name, last_name,
       coalesce(max(played.release_year - earlier.release_year), 0) AS longest_inactivity_years
FROM played
ASOF LEFT JOIN played earlier ON played.actor_id = earlier.actor_id AND played.release_year > earlier.release_year
JOIN person ON person_id = played.actor_id AND role = 'actor'
GROUP BY ALL
ORDER BY longest_inactivity_years DESC, last_name, first_name, played.actor_id
