-- The interaction log with whole values equal to Like, ignoring case and accents, set to Heart.
SELECT id, user_id, created_at,
       CASE WHEN lower(strip_accents(engagement_type)) = 'like' THEN 'Heart' ELSE engagement_type END AS engagement_type
FROM user_interactions
