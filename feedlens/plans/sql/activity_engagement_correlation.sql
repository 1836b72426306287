-- Pearson correlations over post owners of (likes + comments given) and of posts with engagement received.
WITH pe AS (
  SELECT p.id, p.user_id, COUNT(DISTINCT l.user_id) + COUNT(DISTINCT c.id) AS e
  FROM photos p LEFT JOIN likes l ON l.photo_id = p.id LEFT JOIN comments c ON c.photo_id = p.id GROUP BY p.id, p.user_id),
o AS (SELECT pe.user_id, SUM(e) AS y, COUNT(*) AS z FROM pe JOIN users u ON u.id = pe.user_id GROUP BY pe.user_id),
d AS (
  SELECT CAST((SELECT COUNT(*) FROM likes l WHERE l.user_id = o.user_id)
            + (SELECT COUNT(*) FROM comments c WHERE c.user_id = o.user_id) AS DOUBLE) AS x,
         CAST(y AS DOUBLE) AS y, CAST(z AS DOUBLE) AS z
  FROM o),
s AS (SELECT COUNT(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, var_pop(z) AS vz, corr(x, y) AS cxy, corr(z, y) AS czy FROM d)
SELECT CAST(n AS BIGINT) AS users,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy END AS corr_activity_engagement,
       CASE WHEN n >= 2 AND vz > 0 AND vy > 0 THEN czy END AS corr_posts_engagement
FROM s
