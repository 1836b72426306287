-- Like rows missing any value.
SELECT user_id, photo_id, created_at FROM likes WHERE user_id IS NULL OR photo_id IS NULL OR created_at IS NULL
