SELECT 'language' AS table_name, count(DISTINCT language_id) AS row_count FROM film
UNION ALL SELECT 'category', count(DISTINCT name) FROM (SELECT unnest(categories) AS name FROM film)
UNION ALL SELECT 'film_category', count(name) FROM (SELECT DISTINCT film_id, unnest(categories) AS name FROM film)
UNION ALL SELECT 'film', count(*) FROM film
UNION ALL SELECT 'actor', count(*) FROM person WHERE role = 'actor'
UNION ALL SELECT 'staff', count(*) FROM person WHERE role = 'staff'
UNION ALL SELECT 'customer', count(*) FROM person WHERE role = 'customer'
UNION ALL SELECT 'address', count(*) FROM address
UNION ALL SELECT 'store', count(*) FROM store
UNION ALL SELECT 'film_actor', count(DISTINCT (actor_id, film_id)) FROM film_actor
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'rental', count(*) FROM rental
UNION ALL SELECT 'payment', count(*) FROM payment
