SELECT DISTINCT comment_id, length(trim(content, ' '))::INT AS characters FROM post_comment
