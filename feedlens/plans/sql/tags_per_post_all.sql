-- Mean distinct tags over all posts, untagged posts counting 0.
WITH pc AS (
  SELECT p.id, COUNT(DISTINCT pt.tag_id) AS n FROM photos p LEFT JOIN photo_tags pt ON pt.photo_id = p.id GROUP BY p.id),
s AS (SELECT COUNT(*) AS posts, COUNT(*) FILTER (WHERE n > 0) AS tagged, COALESCE(SUM(n), 0) AS links FROM pc)
SELECT CAST(posts AS BIGINT) AS posts, CAST(tagged AS BIGINT) AS tagged_posts,
       CASE WHEN posts = 0 THEN NULL
            ELSE CAST(((2 * links * 100 + posts) // (2 * posts)) AS DOUBLE) / 100 END AS avg_tags_per_post
FROM s
