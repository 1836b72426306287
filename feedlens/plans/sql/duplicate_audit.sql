-- Per table: rows, rows repeating another exactly, and natural keys held by several rows.
WITH t AS (
  SELECT 'users' AS table_name, 'id' AS key_columns, COUNT(*) AS row_count,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users)) AS repeated_rows,
         (SELECT COUNT(*) FROM (SELECT id FROM users GROUP BY id HAVING COUNT(*) > 1)) AS repeated_keys FROM users
  UNION ALL
  SELECT 'photos', 'id', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM photos)),
         (SELECT COUNT(*) FROM (SELECT id FROM photos GROUP BY id HAVING COUNT(*) > 1)) FROM photos
  UNION ALL
  SELECT 'likes', 'user_id,photo_id', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM likes)),
         (SELECT COUNT(*) FROM (SELECT user_id, photo_id FROM likes GROUP BY user_id, photo_id HAVING COUNT(*) > 1)) FROM likes
  UNION ALL
  SELECT 'comments', 'id', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM comments)),
         (SELECT COUNT(*) FROM (SELECT id FROM comments GROUP BY id HAVING COUNT(*) > 1)) FROM comments
  UNION ALL
  SELECT 'follows', 'follower_id,followee_id', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM follows)),
         (SELECT COUNT(*) FROM (SELECT follower_id, followee_id FROM follows GROUP BY 1, 2 HAVING COUNT(*) > 1)) FROM follows
  UNION ALL
  SELECT 'tags', 'id', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tags)),
         (SELECT COUNT(*) FROM (SELECT id FROM tags GROUP BY id HAVING COUNT(*) > 1)) FROM tags
  UNION ALL
  SELECT 'photo_tags', 'photo_id,tag_id', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM photo_tags)),
         (SELECT COUNT(*) FROM (SELECT photo_id, tag_id FROM photo_tags GROUP BY 1, 2 HAVING COUNT(*) > 1)) FROM photo_tags
  UNION ALL
  SELECT 'user_interactions', 'id', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_interactions)),
         (SELECT COUNT(*) FROM (SELECT id FROM user_interactions GROUP BY id HAVING COUNT(*) > 1)) FROM user_interactions)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       key_columns, CAST(repeated_keys AS BIGINT) AS repeated_keys
FROM t
