-- Per tag: existing linked posts, liked ones, and mean distinct likers with unliked posts as 0.
WITH tp AS (SELECT DISTINCT pt.tag_id, pt.photo_id FROM photo_tags pt JOIN photos p ON p.id = pt.photo_id),
pl AS (SELECT photo_id, COUNT(DISTINCT user_id) AS n FROM likes WHERE user_id IS NOT NULL GROUP BY photo_id),
m AS (
  SELECT tp.tag_id, COUNT(*) AS posts, COUNT(pl.n) AS liked, COALESCE(SUM(pl.n), 0) AS s
  FROM tp LEFT JOIN pl ON pl.photo_id = tp.photo_id GROUP BY tp.tag_id)
SELECT t.id AS tag_id, t.tag_name, CAST(COALESCE(m.posts, 0) AS BIGINT) AS posts,
       CAST(COALESCE(m.liked, 0) AS BIGINT) AS liked_posts,
       CASE WHEN COALESCE(m.posts, 0) = 0 THEN NULL
            ELSE CAST(((2 * m.s * 10000 + m.posts) // (2 * m.posts)) AS DOUBLE) / 10000 END AS mean_likers
FROM tags t LEFT JOIN m ON m.tag_id = t.id
