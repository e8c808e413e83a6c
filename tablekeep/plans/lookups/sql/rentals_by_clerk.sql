SELECT staff_id, count(*) AS rentals, count(*) FILTER (return_date IS NOT NULL) AS returned
FROM rental
GROUP BY staff_id
