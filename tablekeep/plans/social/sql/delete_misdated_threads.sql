WITH RECURSIVE deleted AS (
    SELECT comment_id FROM post_comment WHERE year(created_at) < 2000
    UNION
    SELECT reply.comment_id FROM post_comment reply JOIN deleted ON parent_comment_id = deleted.comment_id
)
SELECT comment_id, count(*) AS rows_removed FROM post_comment SEMI JOIN deleted USING (comment_id) GROUP BY comment_id
