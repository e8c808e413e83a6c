SELECT post_id, window_start, count(*) FILTER (reaction = 'like') AS likes,
       count(*) FILTER (reaction = 'love') AS loves, count(*) FILTER (reaction = 'laugh') AS laughs
FROM (
    SELECT DISTINCT action_id, post_id, reaction, created_at::DATE - unnest(range(7))::INT AS window_start
    FROM user_action
    WHERE kind = 'post_reaction' AND reaction IN ('like', 'love', 'laugh')
      AND post_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY ALL
