-- Every two hashtags on a common post, with lift over chance and the mean engagement of those posts.
WITH links AS (
  SELECT DISTINCT photo_id, tag_id FROM photo_tags
  WHERE photo_id IN (SELECT id FROM photos) AND tag_id IN (SELECT id FROM tags)
), scores AS (
  SELECT p.id,
    (SELECT count(DISTINCT l.user_id) FROM likes l WHERE l.photo_id = p.id)
    + (SELECT count(*) FROM comments c WHERE c.photo_id = p.id) AS total
  FROM photos p
), uses AS (SELECT tag_id, count(*) AS posts FROM links GROUP BY tag_id)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, any_value(ua.posts) AS posts_a, any_value(ub.posts) AS posts_b,
  count(*) AS posts_together,
  count(*) * (SELECT count(DISTINCT photo_id) FROM links) / (any_value(ua.posts) * any_value(ub.posts)) AS lift,
  avg(s.total) AS mean_engagement
FROM links a JOIN links b ON a.photo_id = b.photo_id AND a.tag_id < b.tag_id
JOIN scores s ON s.id = a.photo_id
JOIN uses ua ON ua.tag_id = a.tag_id JOIN uses ub ON ub.tag_id = b.tag_id
GROUP BY a.tag_id, b.tag_id
