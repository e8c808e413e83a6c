SELECT kind, if(kind = 'post_reaction', post_id, comment_id) AS target_id, user_id,
       list_position(['like', 'love', 'laugh'], reaction)::SMALLINT AS reaction_type_id,
       coalesce(created_at, '2021-06-01') AS created_at
FROM user_action
JOIN (SELECT username, min(user_id) AS user_id FROM user_account GROUP BY username) USING (username)
WHERE reaction IN ('like', 'love', 'laugh')
  AND (kind = 'post_reaction' AND post_id IN (SELECT post_id FROM post)
       OR kind = 'comment_reaction' AND comment_id IN (SELECT comment_id FROM post_comment)
          AND (created_at < '2000-01-01') IS NOT TRUE)
QUALIFY row_number() OVER (PARTITION BY kind, target_id, user_id ORDER BY action_id) = 1
