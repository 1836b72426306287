-- Per account: raw in-degree and out-degree.
SELECT u.id AS user_id,
       CAST((SELECT COUNT(*) FROM follows f WHERE f.followee_id = u.id) AS BIGINT) AS followers,
       CAST((SELECT COUNT(*) FROM follows f WHERE f.follower_id = u.id) AS BIGINT) AS followings
FROM users u
