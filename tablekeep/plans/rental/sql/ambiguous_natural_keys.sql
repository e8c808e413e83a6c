SELECT 'film' AS table_name, NULL::VARCHAR AS role, lower(title) AS name_key, NULL::VARCHAR AS first_name_key,
       count(*) AS holders, count(DISTINCT title) AS spellings, min(film_id) AS lowest_id, max(film_id) AS highest_id
FROM film GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'person', role, lower(last_name), lower(first_name),
       count(*), count(DISTINCT (first_name, last_name)), min(person_id), max(person_id)
FROM person GROUP BY ALL HAVING count(*) > 1
