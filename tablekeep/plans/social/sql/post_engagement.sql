WITH written AS (SELECT DISTINCT * FROM post_comment),
acted AS (SELECT * FROM user_action WHERE username IS NOT NULL)
SELECT post_id,
       (SELECT count(*) FROM written WHERE post_id = posts.post_id) AS comments,
       (SELECT count(parent_comment_id) FROM written WHERE post_id = posts.post_id) AS replies,
       (SELECT count(DISTINCT user_id) FROM written WHERE post_id = posts.post_id) AS commenters,
       (SELECT count(DISTINCT username) FROM acted WHERE kind = 'post_reaction' AND post_id = posts.post_id)
           AS reactors,
       (SELECT count(DISTINCT username) FROM acted WHERE kind = 'share' AND post_id = posts.post_id) AS sharers,
       (SELECT count(DISTINCT (comment_id, username)) FROM acted JOIN written USING (comment_id)
        WHERE kind = 'comment_reaction' AND written.post_id = posts.post_id) AS comment_reactions,
       (SELECT max(created_at) FROM written WHERE post_id = posts.post_id) AS last_comment_at
FROM (SELECT DISTINCT post_id FROM post) posts
