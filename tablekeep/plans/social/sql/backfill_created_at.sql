SELECT action_id, kind, coalesce(created_at, '2021-06-01') AS created_at, user_action.created_at IS NULL AS filled
FROM user_action
