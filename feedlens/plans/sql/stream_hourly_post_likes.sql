-- Like rows and distinct likers per post and clock hour, over the whole like log.
SELECT photo_id, CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS hour_start,
       CAST(COUNT(*) AS BIGINT) AS likes, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS likers
FROM likes WHERE photo_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
