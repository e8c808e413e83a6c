SELECT code AS rating, age AS audience_age, count(film_id) AS films
FROM (VALUES ('G', '0+'), ('PG', '10+'), ('PG-13', '13+'), ('R', '17+'), ('NC-17', '18+')) ages (code, age)
LEFT JOIN film ON upper(film.rating) = code
GROUP BY code, age
