-- One row per interaction id: the earliest copy, then the smallest type with NULL last.
SELECT id, user_id, created_at, engagement_type FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at, engagement_type NULLS LAST, user_id) AS rn
  FROM user_interactions) x
WHERE rn = 1
