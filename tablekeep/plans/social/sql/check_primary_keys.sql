WITH keyed AS (
    SELECT 'user_account' AS key_name, user_id::VARCHAR AS one, '' AS two FROM user_account
    UNION ALL SELECT 'post', post_id::VARCHAR, '' FROM post
    UNION ALL SELECT 'post_comment', comment_id::VARCHAR, '' FROM post_comment
    UNION ALL SELECT 'film_actor', actor_id::VARCHAR, film_id::VARCHAR FROM film_actor
    UNION ALL SELECT kind, post_id::VARCHAR, username FROM user_action WHERE kind = 'post_reaction'
    UNION ALL SELECT kind, comment_id::VARCHAR, username FROM user_action WHERE kind = 'comment_reaction'
    UNION ALL SELECT kind, username, followed_username FROM user_action WHERE kind = 'follow'
), numbered AS (
    SELECT key_name, if(one IS NULL OR two IS NULL, 0, row_number() OVER (PARTITION BY key_name, one, two)) AS holder
    FROM keyed
)
SELECT key_name, count(holder) AS row_count, count(*) FILTER (holder = 0) AS null_key_rows,
       count(*) FILTER (holder = 1) AS distinct_keys, count(*) FILTER (holder = 2) AS repeated_keys,
       count(*) FILTER (holder > 1) AS surplus_rows
FROM (
    SELECT unnest(['user_account', 'post', 'post_comment', 'film_actor', 'post_reaction', 'comment_reaction',
           'follow']) AS key_name
)
LEFT JOIN numbered USING (key_name)
GROUP BY key_name
