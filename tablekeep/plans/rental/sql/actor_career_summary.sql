WITH played AS (SELECT DISTINCT actor_id, film_id, release_year FROM film_actor JOIN film USING (film_id)),
rests AS (
    SELECT played.*, later.release_year - played.release_year AS rest
    FROM played
    ASOF LEFT JOIN played later ON played.actor_id = later.actor_id AND played.release_year < later.release_year
)
SELECT person_id AS actor_id, count(film_id) AS films, count(DISTINCT release_year) AS active_years,
       min(release_year) AS first_release_year, max(release_year) AS last_release_year,
       if(films > 0, coalesce(max(rest), 0), NULL) AS longest_inactivity_years,
       first(release_year ORDER BY rest DESC, release_year) FILTER (rest IS NOT NULL) AS gap_start_year
FROM person LEFT JOIN rests ON rests.actor_id = person_id
WHERE role = 'actor'
GROUP BY person_id
