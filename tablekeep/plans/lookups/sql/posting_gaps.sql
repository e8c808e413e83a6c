SELECT user_id, created_at,
       coalesce((epoch_us(lead(created_at) OVER history) - epoch_us(created_at)) // 1000000, 0) AS gap_seconds
FROM (SELECT DISTINCT user_id, created_at FROM post WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
WINDOW history AS (PARTITION BY user_id ORDER BY created_at)
