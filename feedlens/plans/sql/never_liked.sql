-- Accounts whose id is not among the likers, with NOT IN's NULL rules.
SELECT id, username FROM users WHERE id NOT IN (SELECT user_id FROM likes)
