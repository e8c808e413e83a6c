SELECT *
FROM (
    SELECT film_id, unnest([title, language_name, rating]) AS term FROM film
    UNION
    SELECT film_id, unnest(categories) FROM film
)
WHERE term IS NOT NULL
