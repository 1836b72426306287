-- Every follow edge as stored, repeats and self-follows kept.
SELECT follower_id, followee_id, created_at FROM follows
