-- Every like row as stored, repeats kept.
SELECT user_id, photo_id, created_at FROM likes
