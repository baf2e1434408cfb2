WITH waits AS (
    SELECT DISTINCT message_id, queue, enqueued_at,
           epoch_us(TIMESTAMPTZ '2024-01-21 00:00:00+00') - epoch_us(enqueued_at) AS waited_us,
           message_id NOT IN (SELECT message_id FROM acks WHERE acked_at < TIMESTAMPTZ '2024-01-21 00:00:00+00') AS open
    FROM messages
)
SELECT queue,
       count(*) FILTER (waited_us > 0) AS arrived,
       count(*) FILTER (waited_us > 0 AND open) AS pending,
       min(enqueued_at) FILTER (waited_us > 0 AND open) AS oldest_pending_at,
       count(*) FILTER (waited_us > 0 AND open AND waited_us > CAST(max_wait_ms AS hugeint) * 1000) AS overdue
FROM waits FULL JOIN destinations USING (queue)
WHERE starts_with(queue, 'queue://') GROUP BY queue
