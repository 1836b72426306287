-- Rows of every table by the first fault that applies: a missing id, a broken reference, a repeat.
WITH good_photos AS (
  SELECT id FROM photos WHERE id IS NOT NULL AND user_id IN (SELECT id FROM users WHERE id IS NOT NULL)
), judged AS (
  SELECT 'users' AS t, id IS NULL AS no_key, true AS sound, md5(users::VARCHAR) AS whole FROM users
  UNION ALL SELECT 'tags', id IS NULL, true, md5(tags::VARCHAR) FROM tags
  UNION ALL SELECT 'photos', id IS NULL OR user_id IS NULL, id IN (FROM good_photos), md5(photos::VARCHAR) FROM photos
  UNION ALL SELECT 'likes', user_id IS NULL OR photo_id IS NULL,
    user_id IN (SELECT id FROM users) AND photo_id IN (FROM good_photos), md5(likes::VARCHAR) FROM likes
  UNION ALL SELECT 'comments', id IS NULL OR user_id IS NULL OR photo_id IS NULL,
    user_id IN (SELECT id FROM users) AND photo_id IN (FROM good_photos), md5(comments::VARCHAR) FROM comments
  UNION ALL SELECT 'follows', follower_id IS NULL OR followee_id IS NULL,
    follower_id IN (SELECT id FROM users) AND followee_id IN (SELECT id FROM users), md5(follows::VARCHAR) FROM follows
  UNION ALL SELECT 'photo_tags', photo_id IS NULL OR tag_id IS NULL,
    photo_id IN (FROM good_photos) AND tag_id IN (SELECT id FROM tags), md5(photo_tags::VARCHAR) FROM photo_tags
  UNION ALL SELECT 'user_interactions', id IS NULL OR user_id IS NULL, user_id IN (SELECT id FROM users), md5(user_interactions::VARCHAR) FROM user_interactions
)
SELECT t AS table_name, count(*) AS rows_read,
  count(*) FILTER (no_key) AS null_key,
  count(*) FILTER (NOT no_key AND NOT sound) AS dangling,
  count(*) FILTER (NOT no_key AND sound) - count(DISTINCT whole) FILTER (NOT no_key AND sound) AS repeated,
  count(DISTINCT whole) FILTER (NOT no_key AND sound) AS kept
FROM judged GROUP BY t
