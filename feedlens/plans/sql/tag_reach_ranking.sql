-- Tags densely ranked by posts, then distinct likers, then fewest distinct commenters.
WITH pt AS (SELECT DISTINCT tag_id, photo_id FROM photo_tags),
pc AS (SELECT tag_id, COUNT(*) AS n FROM pt GROUP BY tag_id),
lk AS (SELECT pt.tag_id, COUNT(DISTINCT l.user_id) AS n FROM pt JOIN likes l ON l.photo_id = pt.photo_id GROUP BY pt.tag_id),
cm AS (SELECT pt.tag_id, COUNT(DISTINCT c.user_id) AS n FROM pt JOIN comments c ON c.photo_id = pt.photo_id GROUP BY pt.tag_id),
r AS (
  SELECT t.id AS tag_id, t.tag_name, COALESCE(pc.n, 0) AS post_count, COALESCE(lk.n, 0) AS likers,
         COALESCE(cm.n, 0) AS commenters
  FROM tags t LEFT JOIN pc ON pc.tag_id = t.id LEFT JOIN lk ON lk.tag_id = t.id LEFT JOIN cm ON cm.tag_id = t.id)
SELECT tag_id, tag_name, CAST(post_count AS BIGINT) AS post_count, CAST(likers AS BIGINT) AS likers,
       CAST(commenters AS BIGINT) AS commenters,
       CAST(DENSE_RANK() OVER (ORDER BY post_count DESC, likers DESC, commenters ASC) AS BIGINT) AS engagement_rank
FROM r
