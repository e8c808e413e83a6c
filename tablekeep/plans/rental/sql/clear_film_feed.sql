SELECT count(*) AS rows_before, 0::BIGINT AS rows_after FROM film_feed
