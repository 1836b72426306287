-- One wide row per account of given, received and follow measures and the latest act.
WITH pe AS (
  SELECT p.id, p.user_id, COUNT(DISTINCT l.user_id) + COUNT(DISTINCT c.id) AS eng,
         COUNT(DISTINCT l.user_id) + COUNT(DISTINCT c.user_id) AS aud
  FROM photos p LEFT JOIN likes l ON l.photo_id = p.id LEFT JOIN comments c ON c.photo_id = p.id
  GROUP BY p.id, p.user_id)
SELECT u.id AS user_id, u.username,
  CAST((SELECT COUNT(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS posts,
  CAST((SELECT COUNT(*) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS likes_given,
  CAST((SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS comments_written,
  CAST((SELECT COUNT(*) FROM likes l JOIN photos p ON l.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT) AS likes_received,
  CAST((SELECT COUNT(*) FROM comments c JOIN photos p ON c.photo_id = p.id WHERE p.user_id = u.id) AS BIGINT) AS comments_received,
  CAST(COALESCE((SELECT SUM(eng) FROM pe WHERE pe.user_id = u.id), 0) AS BIGINT) AS engagement_received,
  CAST(COALESCE((SELECT SUM(aud) FROM pe WHERE pe.user_id = u.id), 0) AS BIGINT) AS audience_received,
  CAST((SELECT COUNT(*) FROM follows f WHERE f.followee_id = u.id) AS BIGINT) AS followers,
  CAST((SELECT COUNT(*) FROM follows f WHERE f.follower_id = u.id) AS BIGINT) AS followings,
  greatest((SELECT MAX(created_at) FROM likes l WHERE l.user_id = u.id),
           (SELECT MAX(created_at) FROM comments c WHERE c.user_id = u.id),
           (SELECT MAX(created_dat) FROM photos p WHERE p.user_id = u.id)) AS last_activity
FROM users u
