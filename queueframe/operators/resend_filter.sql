WITH marked AS (
    SELECT *, coalesce(correlation_id <> '' AND content IS NOT NULL
                       AND epoch_us(enqueued_at) - epoch_us(lag(enqueued_at) OVER alike) <= 600000000, false) AS is_resend
    FROM (SELECT DISTINCT * FROM messages WHERE starts_with(queue, 'queue://') AND body_kind = 'text')
    WINDOW alike AS (PARTITION BY queue, correlation_id, content ORDER BY enqueued_at, message_id)
)
SELECT message_id, queue,
       IF(is_resend, last_value(IF(is_resend, NULL, message_id) IGNORE NULLS) OVER alike, NULL) AS original_id
FROM marked
WINDOW alike AS (PARTITION BY queue, correlation_id, content ORDER BY enqueued_at, message_id)
