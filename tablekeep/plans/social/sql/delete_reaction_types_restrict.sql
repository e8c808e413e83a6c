SELECT id::SMALLINT AS reaction_type_id, name,
       count(DISTINCT action_id) FILTER (kind = 'post_reaction') AS post_reactions,
       count(DISTINCT action_id) FILTER (kind = 'comment_reaction') AS comment_reactions,
       min(action_id) AS first_blocker_id, count(action_id) = 0 AS deleted
FROM (VALUES (1, 'like'), (2, 'love'), (3, 'laugh'), (4, 'angry')) offered (id, name)
LEFT JOIN user_action ON reaction = name AND kind IN ('post_reaction', 'comment_reaction')
GROUP BY id, name
