SELECT DISTINCT * FROM (SELECT film_id, unnest(special_features) AS feature FROM film) WHERE feature IS NOT NULL
