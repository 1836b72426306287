-- Every account's segment by engagement rank among creators, or non_poster.
WITH pe AS (
  SELECT p.id, p.user_id, COUNT(DISTINCT l.user_id) + COUNT(DISTINCT c.id) AS e
  FROM photos p LEFT JOIN likes l ON l.photo_id = p.id LEFT JOIN comments c ON c.photo_id = p.id GROUP BY p.id, p.user_id),
o AS (SELECT pe.user_id, SUM(e) AS t FROM pe JOIN users u ON u.id = pe.user_id GROUP BY pe.user_id),
r AS (SELECT user_id, t, RANK() OVER (ORDER BY t DESC) AS rk FROM o),
n AS (SELECT COUNT(*) AS n FROM o)
SELECT u.id AS user_id, CAST(r.t AS BIGINT) AS total_engagement,
       CASE WHEN r.rk IS NULL THEN 'non_poster'
            WHEN r.rk <= (n.n + 99) // 100 THEN 'top'
            WHEN r.rk <= (n.n + 9) // 10 THEN 'high'
            WHEN r.rk <= (n.n + 1) // 2 THEN 'mid'
            ELSE 'low' END AS segment
FROM users u LEFT JOIN r ON r.user_id = u.id, n
