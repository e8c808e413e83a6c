SELECT store_id, count(*) FILTER (rating ILIKE 'G') AS copies_g, count(*) FILTER (rating ILIKE 'PG') AS copies_pg,
       count(*) FILTER (rating ILIKE 'PG-13') AS copies_pg_13, count(*) FILTER (rating ILIKE 'R') AS copies_r,
       count(*) FILTER (rating ILIKE 'NC-17') AS copies_nc_17
FROM store LEFT JOIN inventory USING (store_id) LEFT JOIN film USING (film_id)
GROUP BY store_id
