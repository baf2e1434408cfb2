WITH arrivals AS (
    SELECT DISTINCT message_id, queue, enqueued_at, coalesce(strlen(content), 0) AS bytes FROM messages
), marked AS (
    SELECT *, epoch_us(enqueued_at) - epoch_us(lag(enqueued_at) OVER (PARTITION BY queue ORDER BY enqueued_at)) AS gap_us
    FROM arrivals
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 2000000) OVER (PARTITION BY queue ORDER BY enqueued_at) AS burst FROM marked
)
SELECT queue, min(enqueued_at) AS first_at, max(enqueued_at) AS last_at, count(*) AS messages,
       CAST(sum(bytes) AS bigint) AS content_bytes
FROM numbered GROUP BY queue, burst
