WITH limits (table_name, column_name, max_length) AS (
    VALUES ('user_account', 'username', 30), ('user_account', 'email', 255), ('user_account', 'password_hash', 255),
           ('user_account', 'full_name', 100), ('user_account', 'status', 20),
           ('user_account', 'language_code', 5), ('user_account', 'timezone', 60),
           ('post', 'visibility', 15), ('post', 'hashtags', 100), ('post', 'city', 100), ('post', 'country', 100),
           ('post', 'media_url', 500), ('post', 'media_type', 20),
           ('user_action', 'status', 15), ('user_action', 'message', 280)
), cells AS (
    SELECT 'user_account' AS table_name,
           unnest(['username', 'email', 'password_hash', 'full_name', 'status', 'language_code', 'timezone'])
               AS column_name,
           unnest([username, email, password_hash, full_name, status, settings.language_code, settings.timezone])
               AS content
    FROM user_account
    UNION ALL
    SELECT 'post', unnest(['visibility', 'city', 'country']), unnest([visibility, place.city, place.country]) FROM post
    UNION ALL
    SELECT 'post', 'hashtags', unnest(hashtags) FROM post
    UNION ALL
    SELECT 'post', unnest(['media_url', 'media_type']), unnest([entry.media_url, entry.media_type])
    FROM (SELECT unnest(media) AS entry FROM post)
    UNION ALL
    SELECT 'user_action', unnest(['status', 'message']), unnest([status, message]) FROM user_action
)
SELECT table_name, column_name, max_length, count(content) AS values_checked,
       count(*) FILTER (length(content) > max_length) AS too_long, max(length(content))::INT AS longest
FROM limits LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
