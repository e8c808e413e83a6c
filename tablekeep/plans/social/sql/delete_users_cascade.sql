WITH RECURSIVE accounts AS (SELECT * FROM user_account WHERE status = 'closed'),
posts AS (SELECT post_id FROM post SEMI JOIN accounts USING (user_id)),
comments AS (
    SELECT comment_id FROM post_comment WHERE user_id IN (SELECT user_id FROM accounts) OR post_id IN (FROM posts)
    UNION
    SELECT reply.comment_id FROM post_comment reply JOIN comments ON parent_comment_id = comments.comment_id
)
SELECT *, count(*) AS rows_removed
FROM (
    SELECT 'user_account' AS table_name, user_id AS row_id FROM accounts
    UNION ALL SELECT 'post', post_id FROM posts
    UNION ALL SELECT 'post_comment', comment_id FROM post_comment WHERE comment_id IN (FROM comments)
    UNION ALL SELECT 'user_action', action_id FROM user_action
              WHERE post_id IN (FROM posts) OR comment_id IN (FROM comments)
                 OR username IN (SELECT username FROM accounts) OR followed_username IN (SELECT username FROM accounts)
)
GROUP BY ALL
