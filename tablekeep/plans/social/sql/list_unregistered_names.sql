SELECT DISTINCT username, TIMESTAMP '2021-06-01' AS record_ts
FROM user_action ANTI JOIN user_account ON lower(user_account.username) = lower(user_action.username)
WHERE username IS NOT NULL
