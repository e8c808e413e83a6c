SELECT DISTINCT title
FROM (SELECT title, release_year, rental_rate, unnest(categories) AS category FROM film)
WHERE lower(category) = 'animation' AND release_year >= 2017 AND release_year <= 2019 AND rental_rate > 1
ORDER BY title
