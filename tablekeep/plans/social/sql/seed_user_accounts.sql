WITH signups AS (SELECT DISTINCT * FROM user_account),
sound AS (
    SELECT * FROM signups
    WHERE length(username) <= 30 AND length(email) <= 255 AND length(password_hash) <= 255
      AND length(status) <= 20 AND coalesce(length(full_name), 0) <= 100
),
named AS (SELECT * FROM sound QUALIFY row_number() OVER (PARTITION BY username ORDER BY user_id) = 1)
SELECT user_id, username,
       CASE WHEN user_id IN (SELECT min(user_id) FROM named GROUP BY email) THEN 'loaded'
            WHEN user_id IN (SELECT user_id FROM named) THEN 'email_clash'
            WHEN user_id IN (SELECT user_id FROM sound) THEN 'skipped'
            ELSE 'invalid' END AS outcome,
       coalesce(created_at, '2021-06-01') AS created_at
FROM signups
