SELECT release_year,
       count(*) FILTER (category = 'drama') AS number_of_drama_movies,
       count(*) FILTER (category = 'travel') AS number_of_travel_movies,
       count(*) FILTER (category = 'documentary') AS number_of_documentary_movies
FROM (
    SELECT release_year, lower(unnest(categories)) AS category FROM film
    UNION ALL
    SELECT release_year, NULL FROM film
)
GROUP BY release_year
ORDER BY release_year DESC NULLS FIRST
