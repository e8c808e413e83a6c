SELECT DISTINCT post_id, regexp_replace(content, '\r\n?|\n', ' ', 'g') AS content FROM post
