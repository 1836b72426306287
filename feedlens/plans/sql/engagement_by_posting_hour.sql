-- Posts and engagement received per ISO weekday and hour of posting.
WITH pe AS (
  SELECT p.id, p.created_dat, COUNT(DISTINCT l.user_id) + COUNT(DISTINCT c.id) AS e
  FROM photos p LEFT JOIN likes l ON l.photo_id = p.id LEFT JOIN comments c ON c.photo_id = p.id
  WHERE p.created_dat IS NOT NULL GROUP BY p.id, p.created_dat)
SELECT CAST(isodow(created_dat) AS BIGINT) AS weekday, CAST(hour(created_dat) AS BIGINT) AS hour,
       CAST(COUNT(*) AS BIGINT) AS posts, CAST(SUM(e) AS BIGINT) AS total_engagement,
       CAST(SUM(e) AS DOUBLE) / COUNT(*) AS mean_engagement
FROM pe GROUP BY 1, 2
