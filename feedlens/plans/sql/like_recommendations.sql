-- Every account that liked a post, scored against every post it neither liked nor owns; the best ten.
WITH liked AS (
    SELECT DISTINCT user_id, photo_id FROM likes WHERE photo_id IS NOT NULL
),
posts AS (
    SELECT id AS photo_id, user_id AS owner_id FROM photos WHERE id IS NOT NULL AND user_id IS NOT NULL
),
popularity AS (
    SELECT p.photo_id, p.owner_id, CAST(count(l.user_id) AS BIGINT) AS post_likers
    FROM posts p LEFT JOIN liked l ON l.photo_id = p.photo_id
    GROUP BY p.photo_id, p.owner_id
),
affinity AS (
    SELECT l.user_id, p.owner_id, CAST(count(*) AS BIGINT) AS creator_likes
    FROM liked l JOIN posts p ON p.photo_id = l.photo_id
    WHERE p.owner_id <> l.user_id
    GROUP BY l.user_id, p.owner_id
),
accounts AS (
    SELECT DISTINCT user_id FROM liked
),
candidates AS (
    SELECT a.user_id, q.photo_id, q.owner_id, CAST(coalesce(f.creator_likes, 0) AS BIGINT) AS creator_likes, q.post_likers
    FROM accounts a
    CROSS JOIN popularity q
    LEFT JOIN affinity f ON f.user_id = a.user_id AND f.owner_id = q.owner_id
    WHERE q.owner_id <> a.user_id
      AND NOT EXISTS (SELECT 1 FROM liked l WHERE l.user_id = a.user_id AND l.photo_id = q.photo_id)
),
ranked AS (
    SELECT *, post_likers * (creator_likes + 1) AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY post_likers * (creator_likes + 1) DESC, photo_id) AS position
    FROM candidates
)
SELECT user_id, photo_id, owner_id, creator_likes, post_likers,
       CAST(score AS BIGINT) AS score, CAST(position AS BIGINT) AS position
FROM ranked WHERE position <= 10
