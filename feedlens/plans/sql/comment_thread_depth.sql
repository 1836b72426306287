-- Per post: comments, distinct commenters, commenters with two or more comments, the owner's comments.
WITH per_author AS (
    SELECT photo_id, user_id, count(*) AS n
    FROM comments WHERE photo_id IS NOT NULL AND id IS NOT NULL
    GROUP BY photo_id, user_id
),
per_post AS (
    SELECT photo_id,
           sum(n) AS comments,
           count(user_id) AS commenters,
           count(*) FILTER (WHERE user_id IS NOT NULL AND n >= 2) AS repeat_commenters
    FROM per_author GROUP BY photo_id
)
SELECT p.id AS photo_id,
       p.user_id,
       CAST(coalesce(pp.comments, 0) AS BIGINT) AS comments,
       CAST(coalesce(pp.commenters, 0) AS BIGINT) AS commenters,
       CAST(coalesce(pp.repeat_commenters, 0) AS BIGINT) AS repeat_commenters,
       CAST(coalesce((SELECT sum(a.n) FROM per_author a WHERE a.photo_id = p.id AND a.user_id = p.user_id), 0) AS BIGINT)
           AS owner_comments,
       CASE WHEN coalesce(pp.commenters, 0) = 0 THEN NULL
            ELSE CAST((2 * pp.comments * 100 + pp.commenters) // (2 * pp.commenters) AS DOUBLE) / 100 END
           AS comments_per_commenter
FROM photos p LEFT JOIN per_post pp ON pp.photo_id = p.id
WHERE p.id IS NOT NULL
