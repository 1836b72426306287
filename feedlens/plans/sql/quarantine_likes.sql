-- Every like row with the first reason it is held back, or valid.
WITH x AS (
  SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.user_id, l.photo_id, l.created_at ORDER BY l.user_id) AS copy_no
  FROM likes l)
SELECT user_id, photo_id, created_at,
  CASE WHEN user_id IS NULL THEN 'null_user'
       WHEN photo_id IS NULL THEN 'null_photo'
       WHEN created_at IS NULL THEN 'null_time'
       WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
       WHEN photo_id NOT IN (SELECT id FROM photos) THEN 'unknown_photo'
       WHEN created_at > TIMESTAMP '2024-07-01 00:00:00' THEN 'future'
       WHEN copy_no > 1 THEN 'repeat'
       ELSE 'valid' END AS reason
FROM x
