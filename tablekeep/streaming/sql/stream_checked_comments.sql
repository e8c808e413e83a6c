SELECT DISTINCT comment_id, post_id,
       CASE WHEN post_id IS NULL OR user_id IS NULL OR content IS NULL THEN 'missing_value'
            WHEN replace(content, ' ', '') = '' THEN 'blank'
            WHEN created_at < '2000-01-01' THEN 'too_early'
            WHEN post_id NOT IN (SELECT post_id FROM post) THEN 'unknown_post'
            WHEN user_id NOT IN (SELECT user_id FROM user_account) THEN 'unknown_user'
            ELSE 'accepted' END AS verdict
FROM post_comment
