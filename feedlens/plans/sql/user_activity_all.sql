-- Every account with its raw comments, likes and posts and how many of the three are non-zero.
WITH a AS (
  SELECT u.id AS user_id,
         (SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS total_comments,
         (SELECT COUNT(*) FROM likes l WHERE l.user_id = u.id) AS total_likes,
         (SELECT COUNT(*) FROM photos p WHERE p.user_id = u.id) AS total_posts
  FROM users u)
SELECT user_id, CAST(total_comments AS BIGINT) AS total_comments, CAST(total_likes AS BIGINT) AS total_likes,
       CAST(total_posts AS BIGINT) AS total_posts,
       CAST((total_comments > 0)::INT + (total_likes > 0)::INT + (total_posts > 0)::INT AS BIGINT) AS active_kinds
FROM a
