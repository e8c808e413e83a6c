SELECT DISTINCT user_id, status, TIMESTAMP '2021-06-01' AS record_ts FROM user_account
