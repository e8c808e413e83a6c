SELECT target, count(id) AS rows_checked, count(*) FILTER (year(created_at) < 2000) AS violations,
       min(id) FILTER (year(created_at) < 2000) AS first_violation_id, violations = 0 AS attached
FROM (SELECT unnest(['comment', 'share', 'follow']) AS target)
LEFT JOIN (
    SELECT 'comment' AS target, comment_id AS id, created_at FROM post_comment
    UNION ALL
    SELECT kind, action_id, created_at FROM user_action WHERE kind IN ('share', 'follow')
) USING (target)
GROUP BY target
