-- Per referring column: NULL references, dangling references and distinct dangling values.
WITH r AS (
  SELECT 'photos.user_id' AS reference, user_id AS v, user_id IN (SELECT id FROM users) AS hit FROM photos
  UNION ALL SELECT 'likes.user_id', user_id, user_id IN (SELECT id FROM users) FROM likes
  UNION ALL SELECT 'likes.photo_id', photo_id, photo_id IN (SELECT id FROM photos) FROM likes
  UNION ALL SELECT 'comments.user_id', user_id, user_id IN (SELECT id FROM users) FROM comments
  UNION ALL SELECT 'comments.photo_id', photo_id, photo_id IN (SELECT id FROM photos) FROM comments
  UNION ALL SELECT 'follows.follower_id', follower_id, follower_id IN (SELECT id FROM users) FROM follows
  UNION ALL SELECT 'follows.followee_id', followee_id, followee_id IN (SELECT id FROM users) FROM follows
  UNION ALL SELECT 'photo_tags.photo_id', photo_id, photo_id IN (SELECT id FROM photos) FROM photo_tags
  UNION ALL SELECT 'photo_tags.tag_id', tag_id, tag_id IN (SELECT id FROM tags) FROM photo_tags
  UNION ALL SELECT 'user_interactions.user_id', user_id, user_id IN (SELECT id FROM users) FROM user_interactions)
SELECT reference, CAST(COUNT(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_refs,
       CAST(COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS dangling_refs,
       CAST(COUNT(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT hit) AS BIGINT) AS dangling_values
FROM r GROUP BY reference
