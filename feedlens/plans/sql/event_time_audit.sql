-- Per event table: rows, rows before their post, after 2024-07-01, and with no time.
SELECT 'likes' AS table_name, CAST(COUNT(*) AS BIGINT) AS events,
       CAST((SELECT COUNT(*) FROM likes l JOIN photos p ON p.id = l.photo_id WHERE l.created_at < p.created_dat) AS BIGINT) AS before_post,
       CAST(COUNT(*) FILTER (WHERE created_at > TIMESTAMP '2024-07-01 00:00:00') AS BIGINT) AS after_as_of,
       CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_time
FROM likes
UNION ALL
SELECT 'comments', CAST(COUNT(*) AS BIGINT),
       CAST((SELECT COUNT(*) FROM comments c JOIN photos p ON p.id = c.photo_id WHERE c.created_at < p.created_dat) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE created_at > TIMESTAMP '2024-07-01 00:00:00') AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT)
FROM comments
