WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, enqueued_at, 'UTC') - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM messages)
)
SELECT queue, window_start, count(*) AS messages, count(*) FILTER (body_kind <> 'text') AS non_text,
       CAST(sum(coalesce(strlen(content), 0)) AS bigint) AS content_bytes
FROM placed GROUP BY queue, window_start
