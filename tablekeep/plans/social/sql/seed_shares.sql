SELECT row_number() OVER (ORDER BY action_id) AS share_id, post_id, user_id, message,
       coalesce(created_at, '2021-06-01') AS created_at
FROM (
    SELECT * FROM user_action
    JOIN (SELECT username, min(user_id) AS user_id FROM user_account GROUP BY username) USING (username)
    SEMI JOIN post USING (post_id)
    WHERE kind = 'share' AND (length(message) > 280 OR created_at < '2000-01-01') IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY action_id) = 1
)
