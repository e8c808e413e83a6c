WITH decided AS (
    SELECT DISTINCT post_id,
           CASE WHEN (user_id IN (SELECT user_id FROM user_account) AND content IS NOT NULL
                      AND visibility IN ('public', 'friends', 'private')) IS NOT TRUE
                  OR created_at < '2000-01-01' THEN 'post'
                WHEN len([m FOR m IN media IF m.width < 0 OR m.height < 0
                          OR (length(m.media_url) <= 500 AND length(m.media_type) <= 20) IS NOT TRUE]) > 0 THEN 'media'
                WHEN len([tag FOR tag IN hashtags IF tag IS NULL OR length(tag) > 100]) > 0 THEN 'hashtag'
           END AS failed_step,
           1 + coalesce(list_unique([m.media_url FOR m IN media]), 0) + coalesce(list_unique(hashtags), 0) AS size
    FROM post
)
SELECT post_id, failed_step IS NULL AS committed, failed_step, if(failed_step IS NULL, size, 0)::BIGINT AS rows_written
FROM decided
