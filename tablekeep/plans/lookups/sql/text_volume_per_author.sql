SELECT user_id, sum(strlen(content))::BIGINT AS total_bytes,
       [round(total_bytes / 1024 ** (step - 1))::BIGINT || ' ' || unit
        FOR unit, step IN ['bytes', 'kB', 'MB', 'GB', 'TB'] IF round(total_bytes / 1024 ** (step - 1)) < 10240][1]
            AS size_label
FROM (SELECT DISTINCT * FROM post WHERE user_id IS NOT NULL AND content IS NOT NULL)
GROUP BY user_id
