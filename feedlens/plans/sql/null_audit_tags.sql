-- Hashtag rows missing any value.
SELECT id, tag_name, created_at FROM tags WHERE id IS NULL OR tag_name IS NULL OR created_at IS NULL
