WITH statuses AS (
    SELECT username, followed_username,
           last(status ORDER BY created_at, action_id) FILTER (created_at < '2020-01-01') AS old_status,
           last(status ORDER BY created_at, action_id) AS status
    FROM user_action
    WHERE kind = 'follow' AND user_action.status IN ('pending', 'accepted', 'blocked')
      AND username IS NOT NULL AND followed_username IS NOT NULL AND created_at IS NOT NULL
    GROUP BY username, followed_username
)
SELECT *, CASE WHEN old_status IS NULL THEN 'inserted' WHEN old_status = status THEN 'unchanged' ELSE 'updated' END
       AS change
FROM statuses
