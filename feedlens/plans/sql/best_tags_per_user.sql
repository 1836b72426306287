-- Each creator's tags with the most distinct likers plus distinct commenters over qualifying posts.
WITH q AS (
  SELECT DISTINCT p.id AS photo_id, p.user_id AS owner, pt.tag_id
  FROM photos p JOIN users u ON u.id = p.user_id
  JOIN photo_tags pt ON pt.photo_id = p.id JOIN tags t ON t.id = pt.tag_id
  WHERE EXISTS (SELECT 1 FROM likes l WHERE l.photo_id = p.id)
    AND EXISTS (SELECT 1 FROM comments c WHERE c.photo_id = p.id)),
lk AS (SELECT q.owner, q.tag_id, COUNT(DISTINCT l.user_id) AS n FROM q JOIN likes l ON l.photo_id = q.photo_id GROUP BY 1, 2),
cm AS (SELECT q.owner, q.tag_id, COUNT(DISTINCT c.user_id) AS n FROM q JOIN comments c ON c.photo_id = q.photo_id GROUP BY 1, 2),
s AS (
  SELECT k.owner, k.tag_id, COALESCE(lk.n, 0) + COALESCE(cm.n, 0) AS score
  FROM (SELECT DISTINCT owner, tag_id FROM q) k
  LEFT JOIN lk ON lk.owner = k.owner AND lk.tag_id = k.tag_id
  LEFT JOIN cm ON cm.owner = k.owner AND cm.tag_id = k.tag_id),
b AS (SELECT *, MAX(score) OVER (PARTITION BY owner) AS top FROM s)
SELECT b.owner AS user_id, u.username, t.tag_name
FROM b JOIN users u ON u.id = b.owner JOIN tags t ON t.id = b.tag_id
WHERE b.score = b.top
