SELECT release_year, category, count(*) AS listings
FROM (SELECT release_year, lower(unnest(categories)) AS category FROM film)
GROUP BY ALL
