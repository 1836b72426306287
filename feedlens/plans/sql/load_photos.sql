-- Every post row as stored, the time column under its common name.
SELECT id, image_url, user_id, created_dat AS created_at FROM photos
