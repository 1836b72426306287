-- The ten most engaging posts that each inactive account missed from those it follows.
WITH acts AS (
  SELECT user_id, 1 AS kind, created_at FROM likes
  UNION ALL SELECT user_id, 2, created_at FROM comments
  UNION ALL SELECT user_id, 3, created_dat FROM photos
), quiet AS (
  SELECT u.id, max(a.created_at) AS last_activity
  FROM users u JOIN acts a ON a.user_id = u.id AND a.created_at IS NOT NULL
  GROUP BY u.id
  HAVING count(DISTINCT a.kind) = 3 AND max(a.created_at) < TIMESTAMP '2024-04-01'
), missed AS (
  SELECT DISTINCT q.id AS user_id, p.id AS photo_id, p.user_id AS owner_id,
    (SELECT count(DISTINCT l.user_id) FROM likes l WHERE l.photo_id = p.id)
    + (SELECT count(*) FROM comments c WHERE c.photo_id = p.id) AS total_engagement
  FROM quiet q JOIN follows f ON f.follower_id = q.id JOIN photos p ON p.user_id = f.followee_id
  WHERE p.created_dat > q.last_activity AND p.created_dat < TIMESTAMP '2024-07-01'
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY total_engagement DESC, photo_id) AS position,
  photo_id, owner_id, total_engagement
FROM missed QUALIFY position <= 10
