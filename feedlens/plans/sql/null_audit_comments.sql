-- Comment rows missing any value.
SELECT id, comment_text, user_id, photo_id, created_at FROM comments
WHERE id IS NULL OR comment_text IS NULL OR user_id IS NULL OR photo_id IS NULL OR created_at IS NULL
