SELECT post_id, username, reaction, created_at, action_id
FROM user_action
WHERE kind = 'post_reaction'
  AND post_id IS NOT NULL AND username IS NOT NULL AND reaction IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id, username ORDER BY created_at DESC, action_id DESC) = 1
