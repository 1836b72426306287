-- Per account: raw posts, likes given and comments written.
SELECT u.id AS user_id,
       CAST((SELECT COUNT(*) FROM photos p WHERE p.user_id = u.id) AS BIGINT) AS posts,
       CAST((SELECT COUNT(*) FROM likes l WHERE l.user_id = u.id) AS BIGINT) AS likes_given,
       CAST((SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS BIGINT) AS comments_written
FROM users u
