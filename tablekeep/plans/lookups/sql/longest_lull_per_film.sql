WITH busy AS (SELECT DISTINCT film_id, rental_date::DATE AS day FROM rental JOIN inventory USING (inventory_id))
SELECT film_id, (
    SELECT max(coalesce(later.day - busy.day, 0))::INT
    FROM busy ASOF LEFT JOIN busy later ON later.film_id = busy.film_id AND later.day > busy.day
    WHERE busy.film_id = film.film_id
) AS longest_lull_days
FROM film
