-- Unordered pairs following each other, each direction's first time and who moved first.
WITH e AS (
  SELECT follower_id, followee_id, MIN(created_at) AS t FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
  GROUP BY follower_id, followee_id)
SELECT a.follower_id AS user_a, a.followee_id AS user_b, a.t AS a_follows_b_at, b.t AS b_follows_a_at,
       CASE WHEN a.t < b.t THEN a.follower_id WHEN b.t < a.t THEN a.followee_id END AS first_mover
FROM e a JOIN e b ON b.follower_id = a.followee_id AND b.followee_id = a.follower_id
WHERE a.follower_id < a.followee_id
