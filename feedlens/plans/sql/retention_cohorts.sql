-- Share of each sign-up month's accounts active in each month since sign-up, to the data's last month.
WITH a AS (
  SELECT user_id, created_at AS t FROM likes
  UNION ALL SELECT user_id, created_at FROM comments
  UNION ALL SELECT user_id, created_dat FROM photos),
last AS (SELECT CAST(date_trunc('month', MAX(t)) AS DATE) AS m FROM a WHERE t IS NOT NULL),
u AS (SELECT id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM users WHERE created_at IS NOT NULL),
c AS (SELECT cohort, COUNT(*) AS size FROM u GROUP BY cohort),
g AS (
  SELECT c.cohort, c.size, o.k AS month_offset
  FROM c, last, range(0, 1000) o(k)
  WHERE c.cohort + o.k * INTERVAL 1 MONTH <= last.m),
act AS (
  SELECT u.cohort, date_diff('month', u.cohort, CAST(date_trunc('month', a.t) AS DATE)) AS month_offset,
         COUNT(DISTINCT u.id) AS n
  FROM a JOIN u ON u.id = a.user_id WHERE a.t IS NOT NULL AND a.t >= u.created_at GROUP BY 1, 2)
SELECT g.cohort AS cohort_month, CAST(g.month_offset AS BIGINT) AS month_offset, CAST(g.size AS BIGINT) AS cohort_size,
       CAST(COALESCE(act.n, 0) AS BIGINT) AS active, CAST(COALESCE(act.n, 0) AS DOUBLE) / g.size AS rate
FROM g LEFT JOIN act ON act.cohort = g.cohort AND act.month_offset = g.month_offset
