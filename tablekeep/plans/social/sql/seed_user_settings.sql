SELECT DISTINCT user_id, rpad(settings.language_code, 5, ' ') AS language_code, settings.timezone AS timezone,
       settings.is_private IS TRUE AS is_private, settings.allow_tagging IS NOT FALSE AS allow_tagging
FROM user_account
WHERE settings IS NOT NULL AND (length(settings.language_code) > 5 OR length(settings.timezone) > 60) IS NOT TRUE
