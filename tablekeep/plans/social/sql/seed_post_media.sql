WITH entries AS (SELECT post_id, generate_subscripts(media, 1) AS place_no, unnest(media) AS entry FROM post)
SELECT row_number() OVER (ORDER BY post_id, place_no) AS media_id, post_id, entry.*
FROM (
    SELECT * FROM entries
    WHERE length(entry.media_url) <= 500 AND length(entry.media_type) <= 20
      AND (entry.width < 0 OR entry.height < 0) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY post_id, entry.media_url ORDER BY place_no) = 1
)
