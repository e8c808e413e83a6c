WITH ids AS (SELECT username AS name, min(user_id) AS id FROM user_account GROUP BY username)
SELECT follower.id AS follower_user_id, followed.id AS followed_user_id, status,
       coalesce(created_at, '2021-06-01') AS created_at
FROM user_action
JOIN ids follower ON follower.name = username
JOIN ids followed ON followed.name = followed_username
WHERE kind = 'follow' AND status IN ('pending', 'accepted', 'blocked') AND (created_at < '2000-01-01') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY follower.id, followed.id ORDER BY action_id) = 1
