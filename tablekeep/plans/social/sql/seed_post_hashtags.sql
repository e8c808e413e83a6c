WITH entries AS (SELECT post_id, generate_subscripts(hashtags, 1) AS place_no, unnest(hashtags) AS tag_text FROM post),
tags AS (
    SELECT tag_text, row_number() OVER (ORDER BY min([post_id, place_no])) AS hashtag_id
    FROM entries WHERE length(tag_text) <= 100 GROUP BY tag_text
)
SELECT DISTINCT post_id, tag_text, hashtag_id FROM entries JOIN tags USING (tag_text)
