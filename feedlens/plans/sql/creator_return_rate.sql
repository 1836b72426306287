-- Per sign-up month: accounts with a post, those with two posts at most 30 days apart, and the share.
WITH posts AS (
    SELECT user_id, created_dat AS created_at FROM photos WHERE user_id IS NOT NULL AND created_dat IS NOT NULL
),
gaps AS (
    SELECT user_id,
           epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)) AS gap_us
    FROM posts
),
per_user AS (
    SELECT user_id, bool_or(coalesce(gap_us <= 30 * 86400 * 1000000::BIGINT, false)) AS returned
    FROM gaps GROUP BY user_id
),
per_month AS (
    SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS signup_month,
           count(*) AS creators,
           count(*) FILTER (WHERE p.returned) AS returning_creators
    FROM users u JOIN per_user p ON p.user_id = u.id
    GROUP BY 1
)
SELECT signup_month,
       CAST(creators AS BIGINT) AS creators,
       CAST(returning_creators AS BIGINT) AS returning_creators,
       CAST((2 * returning_creators * 10000 + creators) // (2 * creators) AS DOUBLE) / 10000 AS return_rate
FROM per_month
