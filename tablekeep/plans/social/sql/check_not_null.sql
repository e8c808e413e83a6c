WITH cells AS (
    SELECT 'user_account' AS table_name, user_id AS row_id,
           unnest(['username', 'email', 'password_hash', 'status', 'created_at']) AS column_name,
           unnest([username, email, password_hash, status, created_at::VARCHAR]) AS content
    FROM user_account
    UNION ALL
    SELECT 'post', post_id, unnest(['user_id', 'content', 'visibility', 'created_at']),
           unnest([user_id::VARCHAR, content, visibility, created_at::VARCHAR])
    FROM post
    UNION ALL
    SELECT 'post', post_id, unnest(['media_url', 'media_type']), unnest([entry.media_url, entry.media_type])
    FROM (SELECT post_id, unnest(media) AS entry FROM post)
    UNION ALL
    SELECT 'post_comment', comment_id, unnest(['post_id', 'user_id', 'content', 'created_at']),
           unnest([post_id::VARCHAR, user_id::VARCHAR, content, created_at::VARCHAR])
    FROM post_comment
    UNION ALL
    SELECT 'user_action', action_id,
           unnest(['username', 'created_at', 'post_id', 'comment_id', 'reaction', 'followed_username', 'status']),
           unnest([username, created_at::VARCHAR,
                   if(kind IN ('post_reaction', 'share'), post_id::VARCHAR, ''),
                   if(kind = 'comment_reaction', comment_id::VARCHAR, ''),
                   if(kind IN ('post_reaction', 'comment_reaction'), reaction, ''),
                   if(kind = 'follow', followed_username, ''), if(kind = 'follow', status, '')])
    FROM user_action
)
SELECT DISTINCT table_name, row_id, column_name FROM cells WHERE content IS NULL
