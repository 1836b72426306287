-- Per tag and month: new tagged posts and the like rows and likers they drew.
WITH tp AS (SELECT DISTINCT pt.tag_id, pt.photo_id FROM photo_tags pt JOIN tags t ON t.id = pt.tag_id),
np AS (
  SELECT tp.tag_id, CAST(date_trunc('month', p.created_dat) AS DATE) AS month, COUNT(*) AS n
  FROM tp JOIN photos p ON p.id = tp.photo_id WHERE p.created_dat IS NOT NULL GROUP BY 1, 2),
lk AS (
  SELECT tp.tag_id, CAST(date_trunc('month', l.created_at) AS DATE) AS month, COUNT(*) AS n,
         COUNT(DISTINCT l.user_id) AS u
  FROM tp JOIN likes l ON l.photo_id = tp.photo_id WHERE l.created_at IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(np.tag_id, lk.tag_id) AS tag_id, COALESCE(np.month, lk.month) AS month,
       CAST(COALESCE(np.n, 0) AS BIGINT) AS new_posts, CAST(COALESCE(lk.n, 0) AS BIGINT) AS likes,
       CAST(COALESCE(lk.u, 0) AS BIGINT) AS likers
FROM np FULL OUTER JOIN lk ON np.tag_id = lk.tag_id AND np.month = lk.month
