WITH RECURSIVE marked AS (
    SELECT DISTINCT *, coalesce(replace(content, ' ', ''), '') = '' AS blank FROM post_comment
), deleted AS (
    SELECT comment_id, post_id, comment_id AS target_id, 0 AS distance FROM marked WHERE blank
    UNION ALL
    SELECT marked.comment_id, marked.post_id, target_id, distance + 1
    FROM marked JOIN deleted ON parent_comment_id = deleted.comment_id
    WHERE NOT blank
)
SELECT *, (SELECT count(DISTINCT action_id) FROM user_action
           WHERE kind = 'comment_reaction' AND comment_id = deleted.comment_id) AS reactions_deleted
FROM deleted
