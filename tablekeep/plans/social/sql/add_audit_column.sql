SELECT table_name, row_count, row_count AS stamped_rows,
       if(row_count > 0, TIMESTAMP '2021-06-01', NULL) AS first_record_ts, first_record_ts AS last_record_ts
FROM (
    SELECT 'user_account' AS table_name, count(*) AS row_count FROM user_account
    UNION ALL SELECT 'post', count(*) FROM post
    UNION ALL SELECT 'post_comment', count(*) FROM post_comment
    UNION ALL SELECT 'user_action', count(*) FROM user_action
)
