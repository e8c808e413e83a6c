WITH RECURSIVE screened AS (
    SELECT DISTINCT *,
           CASE WHEN post_id IS NULL OR user_id IS NULL OR content IS NULL
                  OR replace(content, ' ', '') = '' OR created_at < '2000-01-01' THEN 'invalid'
                WHEN post_id NOT IN (SELECT post_id FROM post)
                  OR user_id NOT IN (SELECT user_id FROM user_account) THEN 'orphan' END AS fault
    FROM post_comment
), decided AS (
    SELECT comment_id, parent_comment_id,
           coalesce(fault, if(comment_id > min(comment_id) OVER alike, 'duplicate', NULL)) AS refusal
    FROM screened
    WINDOW alike AS (PARTITION BY fault, post_id, user_id, content)
), lost AS (
    SELECT comment_id FROM decided
    WHERE parent_comment_id IS NOT NULL
      AND parent_comment_id NOT IN (SELECT comment_id FROM decided WHERE refusal IS NULL)
    UNION
    SELECT decided.comment_id FROM decided JOIN lost ON parent_comment_id = lost.comment_id
)
SELECT comment_id, coalesce(refusal, if(comment_id IN (FROM lost), 'parent_lost', 'loaded')) AS outcome FROM decided
