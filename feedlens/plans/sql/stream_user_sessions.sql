-- Sessions per account over likes and comments: a new one after 30 or more quiet minutes.
WITH e AS (
  SELECT user_id, created_at AS t, 'like' AS kind FROM likes WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  UNION ALL
  SELECT user_id, created_at, 'comment' FROM comments WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
o AS (SELECT *, LAG(t) OVER (PARTITION BY user_id ORDER BY t) AS prev FROM e),
s AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR t - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY t, kind ROWS UNBOUNDED PRECEDING) AS sid
  FROM o)
SELECT user_id, MIN(t) AS session_start, MAX(t) AS session_end,
       CAST(COUNT(*) FILTER (WHERE kind = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE kind = 'comment') AS BIGINT) AS comments
FROM s GROUP BY user_id, sid
