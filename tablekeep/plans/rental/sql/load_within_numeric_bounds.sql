WITH tested AS (
    SELECT DISTINCT feed_id, release_year, rental_duration, rental_rate, length, round(replacement_cost) AS cost,
           nullif(concat_ws(',',
               if(release_year NOT BETWEEN -32768 AND 32767, 'release_year', NULL),
               if(rental_duration NOT BETWEEN -32768 AND 32767, 'rental_duration', NULL),
               if(abs(rental_rate) > 9.99, 'rental_rate', NULL),
               if(length NOT BETWEEN -128 AND 127, 'length', NULL),
               if(cost NOT BETWEEN -32768 AND 32767, 'replacement_cost', NULL)
           ), '') AS bad_columns
    FROM film_feed
)
SELECT feed_id, 'loaded' AS outcome, bad_columns, release_year::SMALLINT AS release_year,
       rental_duration::SMALLINT AS rental_duration, rental_rate::DECIMAL(3, 2) AS rental_rate,
       length::TINYINT AS length, cost::SMALLINT AS replacement_cost
FROM tested WHERE bad_columns IS NULL
UNION ALL BY NAME
SELECT feed_id, 'out_of_range' AS outcome, bad_columns FROM tested WHERE bad_columns IS NOT NULL
