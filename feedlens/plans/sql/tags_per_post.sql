-- Mean distinct tags per tagged post, exact, rounded half up to 2 decimals.
WITH pt AS (SELECT photo_id, COUNT(DISTINCT tag_id) AS n FROM photo_tags GROUP BY photo_id),
s AS (SELECT SUM(n) AS links, COUNT(*) AS posts FROM pt)
SELECT CASE WHEN posts = 0 THEN NULL
            ELSE CAST(((2 * links * 100 + posts) // (2 * posts)) AS DOUBLE) / 100 END AS avg_tags_per_post
FROM s
