WITH RECURSIVE links AS (SELECT DISTINCT comment_id, parent_comment_id AS parent FROM post_comment),
placed AS (
    SELECT comment_id, if(parent IS NULL, 'rooted', 'broken') AS state,
           if(parent IS NULL, comment_id, NULL) AS root_id, if(parent IS NULL, 0, NULL) AS depth
    FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT comment_id FROM links)
    UNION ALL
    SELECT links.comment_id, state, root_id, depth + 1 FROM links JOIN placed ON parent = placed.comment_id
)
SELECT comment_id, coalesce(state, 'cyclic') AS state, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM links LEFT JOIN placed USING (comment_id)
