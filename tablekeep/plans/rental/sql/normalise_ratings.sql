SELECT upper(film.rating) AS rating, count(*) AS films_corrected
FROM film
WHERE film.rating <> upper(film.rating) AND upper(film.rating) IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
GROUP BY ALL
