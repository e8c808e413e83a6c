WITH named AS (SELECT DISTINCT entry.first_name, entry.last_name FROM (SELECT unnest(actors) AS entry FROM film_feed))
SELECT (SELECT coalesce(max(person_id), 0) FROM person) + row_number() OVER (ORDER BY first_name, last_name)
       AS actor_id,
       first_name, last_name, TIMESTAMP '2021-06-01' AS last_update
FROM named
ANTI JOIN person known
  ON known.role = 'actor'
 AND lower(known.first_name) = lower(named.first_name) AND lower(known.last_name) = lower(named.last_name)
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
