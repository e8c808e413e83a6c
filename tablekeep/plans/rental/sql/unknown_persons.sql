WITH links (link) AS (
    VALUES ('film_actor.actor_id'), ('rental.customer_id'), ('rental.staff_id'), ('payment.customer_id'),
           ('payment.staff_id')
), named AS (
    SELECT 'film_actor.actor_id' AS link, 'actor' AS role, actor_id AS person_id FROM film_actor
    UNION ALL SELECT 'rental.customer_id', 'customer', customer_id FROM rental
    UNION ALL SELECT 'rental.staff_id', 'staff', staff_id FROM rental
    UNION ALL SELECT 'payment.customer_id', 'customer', customer_id FROM payment
    UNION ALL SELECT 'payment.staff_id', 'staff', staff_id FROM payment
)
SELECT link, count(person_id) AS orphans, count(DISTINCT person_id) AS missing_ids
FROM links LEFT JOIN (SELECT * FROM named ANTI JOIN person USING (role, person_id)) USING (link)
GROUP BY link
