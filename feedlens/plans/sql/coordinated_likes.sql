-- Pairs of accounts that liked three or more posts within five minutes of each other.
WITH near AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, a.photo_id,
    min(least(a.created_at, b.created_at)) AS first_at, max(greatest(a.created_at, b.created_at)) AS last_at
  FROM likes a JOIN likes b ON a.photo_id = b.photo_id AND a.user_id < b.user_id
    AND b.created_at BETWEEN a.created_at - INTERVAL 5 MINUTE AND a.created_at + INTERVAL 5 MINUTE
  GROUP BY ALL
)
SELECT user_a, user_b, count(*) AS posts, min(first_at) AS first_at, max(last_at) AS last_at
FROM near GROUP BY user_a, user_b HAVING count(*) >= 3
