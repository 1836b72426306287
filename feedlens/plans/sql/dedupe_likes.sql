-- One like per (user, post) with known ids: earliest known time and stored row count.
SELECT user_id, photo_id, MIN(created_at) AS created_at, CAST(COUNT(*) AS BIGINT) AS like_rows
FROM likes WHERE user_id IS NOT NULL AND photo_id IS NOT NULL GROUP BY user_id, photo_id
