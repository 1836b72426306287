-- Accounts tied for the most posts + likes given + comments written, with sign-up month.
WITH e AS (
  SELECT u.id, u.username, strftime(u.created_at, '%Y-%m') AS account_date,
         (SELECT COUNT(*) FROM photos p WHERE p.user_id = u.id)
       + (SELECT COUNT(*) FROM likes l WHERE l.user_id = u.id)
       + (SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS engagement
  FROM users u)
SELECT id, username, account_date, CAST(engagement AS BIGINT) AS engagement FROM e
WHERE engagement = (SELECT MAX(engagement) FROM e)
