-- Like rows and likers per known tag and one-hour window starting every 15 minutes.
WITH tp AS (SELECT DISTINCT pt.photo_id, pt.tag_id FROM photo_tags pt JOIN tags t ON t.id = pt.tag_id),
w AS (
  SELECT l.user_id, l.photo_id, time_bucket(INTERVAL 15 MINUTE, l.created_at) - k.k * INTERVAL 15 MINUTE AS window_start
  FROM likes l, range(0, 4) k(k)
  WHERE l.photo_id IS NOT NULL AND l.created_at IS NOT NULL)
SELECT tp.tag_id, w.window_start, t.tag_name, CAST(COUNT(*) AS BIGINT) AS likes,
       CAST(COUNT(DISTINCT w.user_id) AS BIGINT) AS likers
FROM w JOIN tp ON tp.photo_id = w.photo_id JOIN tags t ON t.id = tp.tag_id
GROUP BY tp.tag_id, w.window_start, t.tag_name
