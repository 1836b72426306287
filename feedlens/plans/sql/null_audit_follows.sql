-- Follow rows missing any value.
SELECT follower_id, followee_id, created_at FROM follows
WHERE follower_id IS NULL OR followee_id IS NULL OR created_at IS NULL
