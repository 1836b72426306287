-- Every interaction row as stored, redeliveries kept.
SELECT id, user_id, created_at, engagement_type FROM user_interactions
