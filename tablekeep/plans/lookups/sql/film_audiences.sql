SELECT film_id, rating,
       MAP {'G': '0+', 'PG': '10+', 'PG-13': '13+', 'R': '17+', 'NC-17': '18+'}[upper(rating)] AS audience_age
FROM film
