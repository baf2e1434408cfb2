WITH chosen AS (
    SELECT DISTINCT * FROM messages
    WHERE starts_with(queue, 'queue://') AND body_kind = 'text'
      AND enqueued_at >= TIMESTAMPTZ '2024-01-11 00:00:00+00' AND enqueued_at < TIMESTAMPTZ '2024-01-21 00:00:00+00'
)
SELECT message_id AS source_id, 'queue://replay.' || chosen.queue[9:] AS queue,
       row_number() OVER (PARTITION BY chosen.queue ORDER BY enqueued_at, message_id) AS seq,
       content, correlation_id, jms_type
FROM chosen
