-- Accounts with likes, comments and posts, whose latest of the three is before 2024-04-01.
WITH m AS (
  SELECT u.id, u.username,
         (SELECT MAX(created_at) FROM likes l WHERE l.user_id = u.id) AS ll,
         (SELECT MAX(created_at) FROM comments c WHERE c.user_id = u.id) AS lc,
         (SELECT MAX(created_dat) FROM photos p WHERE p.user_id = u.id) AS lp
  FROM users u)
SELECT id, username, greatest(ll, lc, lp) AS last_activity FROM m
WHERE ll IS NOT NULL AND lc IS NOT NULL AND lp IS NOT NULL
  AND greatest(ll, lc, lp) < TIMESTAMP '2024-04-01 00:00:00'
