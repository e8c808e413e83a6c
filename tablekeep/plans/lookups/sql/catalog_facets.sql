SELECT release_year, rating, language_name FROM film GROUP BY ALL
