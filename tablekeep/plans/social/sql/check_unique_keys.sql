SELECT key_name, row_id, count(*) OVER same AS holders, min(row_id) OVER same AS first_row_id
FROM (
    SELECT 'username' AS key_name, user_id AS row_id, username AS held FROM user_account
    UNION SELECT 'email', user_id, email FROM user_account
    UNION SELECT 'share', action_id, post_id || ' ' || username FROM user_action WHERE kind = 'share'
)
WHERE held IS NOT NULL
WINDOW same AS (PARTITION BY key_name, held)
QUALIFY holders > 1
