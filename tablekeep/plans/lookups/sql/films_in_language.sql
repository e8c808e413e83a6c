SELECT film_id, title, language_id FROM film WHERE language_name ILIKE 'english'
