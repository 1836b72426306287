-- Distinct accounts per month that liked, commented, posted, and did any of these.
WITH a AS (
  SELECT user_id, created_at AS t, 'like' AS kind FROM likes
  UNION ALL SELECT user_id, created_at, 'comment' FROM comments
  UNION ALL SELECT user_id, created_dat, 'post' FROM photos),
m AS (SELECT user_id, CAST(date_trunc('month', t) AS DATE) AS month, kind FROM a WHERE user_id IS NOT NULL AND t IS NOT NULL)
SELECT month,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE kind = 'like') AS BIGINT) AS likers,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE kind = 'comment') AS BIGINT) AS commenters,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE kind = 'post') AS BIGINT) AS posters,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS active_users
FROM m GROUP BY month
