SELECT DISTINCT user_id, NULL::VARCHAR AS language_code, NULL::VARCHAR AS timezone, false AS is_private,
       true AS allow_tagging
FROM user_account
WHERE settings IS NULL
