-- Per (day, owner): like and comment rows received that day on the owner's posts and distinct likers.
WITH e AS (
  SELECT CAST(l.created_at AS DATE) AS day, p.user_id AS owner, l.user_id AS actor, 'like' AS kind
  FROM likes l JOIN photos p ON p.id = l.photo_id WHERE l.created_at IS NOT NULL AND p.user_id IS NOT NULL
  UNION ALL
  SELECT CAST(c.created_at AS DATE), p.user_id, c.user_id, 'comment'
  FROM comments c JOIN photos p ON p.id = c.photo_id WHERE c.created_at IS NOT NULL AND p.user_id IS NOT NULL)
SELECT day, owner AS user_id, CAST(COUNT(*) FILTER (WHERE kind = 'like') AS BIGINT) AS likes_received,
       CAST(COUNT(*) FILTER (WHERE kind = 'comment') AS BIGINT) AS comments_received,
       CAST(COUNT(DISTINCT actor) FILTER (WHERE kind = 'like') AS BIGINT) AS likers
FROM e GROUP BY day, owner
