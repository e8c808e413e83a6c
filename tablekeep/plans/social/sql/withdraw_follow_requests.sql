SELECT * FROM user_action
WHERE kind = 'follow' AND status = 'pending'
  AND username IN (SELECT username FROM user_account WHERE status <> 'active')
