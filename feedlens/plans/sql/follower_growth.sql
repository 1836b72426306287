-- Per account and month with new followers: new distinct edges and the running total.
WITH e AS (
  SELECT follower_id, followee_id, MIN(created_at) AS t FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL GROUP BY follower_id, followee_id),
m AS (
  SELECT e.followee_id AS user_id, CAST(date_trunc('month', e.t) AS DATE) AS month, COUNT(*) AS n
  FROM e JOIN users u ON u.id = e.followee_id WHERE e.t IS NOT NULL GROUP BY 1, 2)
SELECT user_id, month, CAST(n AS BIGINT) AS new_followers,
       CAST(SUM(n) OVER (PARTITION BY user_id ORDER BY month) AS BIGINT) AS followers_to_date
FROM m
