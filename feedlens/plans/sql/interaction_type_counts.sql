-- Events per stored type and per type once blanks, accents and case are ignored.
WITH v AS (SELECT engagement_type, COUNT(*) AS events FROM user_interactions GROUP BY engagement_type),
n AS (SELECT engagement_type, events,
             lower(strip_accents(regexp_replace(engagement_type, '^\s+|\s+$', '', 'g'))) AS normalized FROM v)
SELECT engagement_type, CAST(events AS BIGINT) AS events, normalized,
       CAST(SUM(events) OVER (PARTITION BY normalized) AS BIGINT) AS normalized_events
FROM n
