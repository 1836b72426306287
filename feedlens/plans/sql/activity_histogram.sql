-- Accounts per power-of-two band of total actions.
WITH a AS (
  SELECT (SELECT COUNT(*) FROM photos p WHERE p.user_id = u.id)
       + (SELECT COUNT(*) FROM likes l WHERE l.user_id = u.id)
       + (SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS actions
  FROM users u),
b AS (SELECT CASE WHEN actions = 0 THEN 0 ELSE length(bin(actions)) END AS band FROM a)
SELECT CAST(band AS BIGINT) AS band,
       CAST(CASE WHEN band = 0 THEN 0 ELSE 1::BIGINT << (band - 1) END AS BIGINT) AS low,
       CAST(CASE WHEN band = 0 THEN 0 ELSE (1::BIGINT << band) - 1 END AS BIGINT) AS high,
       CAST(COUNT(*) AS BIGINT) AS users,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM users) AS share
FROM b GROUP BY band
