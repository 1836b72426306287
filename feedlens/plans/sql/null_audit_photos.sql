-- Post rows missing any value.
SELECT id, image_url, user_id, created_dat AS created_at FROM photos
WHERE id IS NULL OR image_url IS NULL OR user_id IS NULL OR created_dat IS NULL
