-- Account rows missing any value.
SELECT id, username, created_at FROM users WHERE id IS NULL OR username IS NULL OR created_at IS NULL
