SELECT row_number() OVER (ORDER BY min(post_id)) AS location_id, place.city AS city, place.country AS country,
       first(place.latitude ORDER BY post_id) AS latitude, first(place.longitude ORDER BY post_id) AS longitude
FROM post
WHERE length(place.city) <= 100 AND coalesce(length(place.country), 0) <= 100
GROUP BY place.city, place.country
