SELECT 'post_date' AS rule_name, post_id AS row_id FROM post WHERE year(created_at) < 2000
UNION SELECT 'comment_date', comment_id FROM post_comment WHERE year(created_at) < 2000
UNION SELECT kind || '_date', action_id FROM user_action
      WHERE kind IN ('share', 'follow', 'comment_reaction') AND year(created_at) < 2000
UNION SELECT 'post_visibility', post_id FROM post WHERE visibility NOT IN ('public', 'friends', 'private')
UNION SELECT 'media_size', post_id FROM (SELECT post_id, unnest(media) AS entry FROM post)
      WHERE entry.width < 0 OR entry.height < 0
UNION SELECT 'comment_blank', comment_id FROM post_comment WHERE replace(content, ' ', '') = ''
UNION SELECT 'follow_status', action_id FROM user_action
      WHERE kind = 'follow' AND status NOT IN ('pending', 'accepted', 'blocked')
UNION SELECT 'reaction_type', action_id FROM user_action
      WHERE kind = 'post_reaction' AND reaction NOT IN ('like', 'love', 'laugh')
