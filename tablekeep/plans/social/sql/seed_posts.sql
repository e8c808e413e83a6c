WITH screened AS (
    SELECT DISTINCT *,
           CASE WHEN user_id IS NULL OR content IS NULL OR created_at < '2000-01-01'
                  OR (visibility IN ('public', 'friends', 'private')) IS NOT TRUE THEN 'invalid'
                WHEN user_id NOT IN (SELECT user_id FROM user_account) THEN 'orphan' END AS fault
    FROM post
), decided AS (
    SELECT *, coalesce(fault,
           if(post_id = min(post_id) OVER (PARTITION BY fault, user_id, content), 'loaded', 'duplicate')) AS outcome
    FROM screened
), towns AS (
    SELECT place.city AS city, place.country AS country, row_number() OVER (ORDER BY min(post_id)) AS location_id
    FROM post
    WHERE length(place.city) <= 100 AND coalesce(length(place.country), 0) <= 100
    GROUP BY 1, 2
)
SELECT post_id, outcome, coalesce(created_at, '2021-06-01') AS created_at,
       location_id IS NOT NULL AS has_location, location_id
FROM decided
LEFT JOIN towns ON city = if(outcome = 'loaded', place.city, NULL) AND country IS NOT DISTINCT FROM place.country
