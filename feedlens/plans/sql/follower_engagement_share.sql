-- Likes and comments per creator by whether the actor followed it at that moment, later or never.
WITH events AS (
  SELECT user_id, photo_id, created_at FROM likes UNION ALL SELECT user_id, photo_id, created_at FROM comments
), judged AS (
  SELECT p.user_id AS owner_id,
    CASE WHEN e.user_id = p.user_id THEN 'own'
      WHEN EXISTS (SELECT 1 FROM follows f WHERE f.follower_id = e.user_id AND f.followee_id = p.user_id AND f.created_at <= e.created_at) THEN 'then'
      WHEN EXISTS (SELECT 1 FROM follows f WHERE f.follower_id = e.user_id AND f.followee_id = p.user_id AND f.created_at > e.created_at) THEN 'later'
      ELSE 'never' END AS kind
  FROM events e JOIN photos p ON p.id = e.photo_id
  WHERE e.user_id IS NOT NULL AND e.created_at IS NOT NULL
)
SELECT u.id AS user_id,
  count(*) FILTER (kind = 'own') AS own,
  count(*) FILTER (kind = 'then') AS from_followers,
  count(*) FILTER (kind = 'later') AS from_later_followers,
  count(*) FILTER (kind = 'never') AS from_others,
  count(*) FILTER (kind = 'then') / nullif(count(*) FILTER (kind <> 'own'), 0) AS follower_share
FROM users u LEFT JOIN judged j ON j.owner_id = u.id
WHERE u.id IN (SELECT user_id FROM photos)
GROUP BY u.id
