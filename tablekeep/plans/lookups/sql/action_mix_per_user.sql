SELECT username,
       count(DISTINCT action_id) FILTER (kind = 'post_reaction') AS post_reactions,
       count(DISTINCT action_id) FILTER (kind = 'comment_reaction') AS comment_reactions,
       count(DISTINCT action_id) FILTER (kind = 'share') AS shares,
       count(DISTINCT action_id) FILTER (kind = 'follow') AS follows
FROM user_action
WHERE username IS NOT NULL
GROUP BY username
