-- Per sign-up month: accounts, their raw posts, likes and comments, and engagement received.
WITH pe AS (
  SELECT p.id, p.user_id, COUNT(DISTINCT l.user_id) + COUNT(DISTINCT c.id) AS e
  FROM photos p LEFT JOIN likes l ON l.photo_id = p.id LEFT JOIN comments c ON c.photo_id = p.id GROUP BY p.id, p.user_id),
x AS (
  SELECT strftime(u.created_at, '%Y-%m') AS signup_month,
         (SELECT COUNT(*) FROM photos p WHERE p.user_id = u.id) AS posts,
         (SELECT COUNT(*) FROM likes l WHERE l.user_id = u.id) AS likes_given,
         (SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS comments_written,
         COALESCE((SELECT SUM(e) FROM pe WHERE pe.user_id = u.id), 0) AS received
  FROM users u)
SELECT signup_month, CAST(COUNT(*) AS BIGINT) AS users, CAST(SUM(posts) AS BIGINT) AS posts,
       CAST(SUM(likes_given) AS BIGINT) AS likes_given, CAST(SUM(comments_written) AS BIGINT) AS comments_written,
       CAST(SUM(received) AS BIGINT) AS engagement_received,
       CAST(SUM(posts) + SUM(likes_given) + SUM(comments_written) AS DOUBLE) / COUNT(*) AS mean_actions
FROM x GROUP BY signup_month
