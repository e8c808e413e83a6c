SELECT DISTINCT ON (post_id) user_id, post_id, created_at FROM post
UNION ALL
SELECT DISTINCT ON (comment_id) user_id, post_id, created_at FROM post_comment
