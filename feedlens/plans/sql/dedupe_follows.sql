-- One edge per ordered pair with known ids: earliest known time and stored row count.
SELECT follower_id, followee_id, MIN(created_at) AS created_at, CAST(COUNT(*) AS BIGINT) AS edge_rows
FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL GROUP BY follower_id, followee_id
