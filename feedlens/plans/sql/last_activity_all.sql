-- Latest like, comment and post per account, and whole days of silence at 2024-07-01.
WITH m AS (
  SELECT u.id AS user_id,
         (SELECT MAX(created_at) FROM likes l WHERE l.user_id = u.id) AS last_like,
         (SELECT MAX(created_at) FROM comments c WHERE c.user_id = u.id) AS last_comment,
         (SELECT MAX(created_dat) FROM photos p WHERE p.user_id = u.id) AS last_post
  FROM users u),
g AS (SELECT *, greatest(last_like, last_comment, last_post) AS last_activity FROM m)
SELECT user_id, last_like, last_comment, last_post, last_activity,
       CAST(floor(datediff('microsecond', last_activity, TIMESTAMP '2024-07-01 00:00:00') / 86400000000.0) AS BIGINT) AS idle_days
FROM g
