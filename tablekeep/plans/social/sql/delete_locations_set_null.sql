SELECT post_id, user_id, place.city AS city, place.country AS country, false AS cleared
FROM post WHERE place.country IS DISTINCT FROM 'Velmoria'
UNION ALL
SELECT post_id, user_id, NULL, NULL, true FROM post WHERE place.country = 'Velmoria'
