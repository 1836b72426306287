-- Likes, comments and likers by sign-up month, hashtag and weekday, with every subtotal.
WITH log AS (
  SELECT row_number() OVER () AS event, * FROM (
    SELECT user_id, photo_id, created_at, true AS liked FROM likes WHERE created_at IS NOT NULL
    UNION ALL SELECT user_id, photo_id, created_at, false FROM comments WHERE created_at IS NOT NULL)
), events AS (
  SELECT l.event, l.user_id, l.liked, strftime(u.created_at, '%Y-%m') AS signup_month, isodow(l.created_at) AS weekday, t.tag_id
  FROM log l LEFT JOIN users u ON u.id = l.user_id
  LEFT JOIN (SELECT DISTINCT photo_id, tag_id FROM photo_tags) t ON t.photo_id = l.photo_id
)
SELECT grouping(signup_month) = 0 AS by_month, grouping(tag_id) = 0 AS by_tag, grouping(weekday) = 0 AS by_weekday,
  signup_month, tag_id, weekday,
  count(DISTINCT event) FILTER (liked) AS likes,
  count(DISTINCT event) FILTER (NOT liked) AS comments,
  count(DISTINCT user_id) FILTER (liked) AS likers
FROM events GROUP BY CUBE (signup_month, tag_id, weekday)
