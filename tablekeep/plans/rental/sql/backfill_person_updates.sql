SELECT * REPLACE (coalesce(last_update, '2021-06-01') AS last_update) FROM person
