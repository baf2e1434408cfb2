WITH arrivals AS (
    SELECT DISTINCT message_id, queue, enqueued_at, coalesce(strlen(content), 0) AS bytes FROM messages
), marked AS (
    SELECT *, epoch_us(enqueued_at) - epoch_us(lag(enqueued_at) OVER (PARTITION BY queue ORDER BY enqueued_at)) AS gap_us
    FROM arrivals
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 1000000) OVER (PARTITION BY queue ORDER BY enqueued_at) AS burst FROM marked
)
SELECT message_id, queue, burst AS batch_id, count(*) OVER (PARTITION BY queue, burst) AS batch_size FROM numbered
