-- Self-likes, self-comments and self-follows: rows, distinct accounts and share of their table.
WITH sl AS (SELECT l.user_id FROM likes l JOIN photos p ON p.id = l.photo_id WHERE l.user_id = p.user_id),
sc AS (SELECT c.user_id FROM comments c JOIN photos p ON p.id = c.photo_id WHERE c.user_id = p.user_id),
sf AS (SELECT follower_id AS user_id FROM follows WHERE follower_id = followee_id)
SELECT 'self_like' AS kind, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM likes) AS share FROM sl
UNION ALL
SELECT 'self_comment', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT user_id) AS BIGINT),
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM comments) FROM sc
UNION ALL
SELECT 'self_follow', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT user_id) AS BIGINT),
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM follows) FROM sf
