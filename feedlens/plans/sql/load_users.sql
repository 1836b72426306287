-- Every account row as stored.
SELECT id, username, created_at FROM users
