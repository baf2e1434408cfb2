WITH arrivals AS (
    SELECT DISTINCT *, greatest(epoch_us(enqueued_at), epoch_us(TIMESTAMPTZ '2024-01-11 00:00:00+00')) AS taken_us
    FROM messages WHERE starts_with(queue, 'queue://') AND body_kind = 'text'
), gaps AS (
    SELECT *, taken_us - lag(taken_us, 1, epoch_us(TIMESTAMPTZ '2024-01-11 00:00:00+00'))
                         OVER (PARTITION BY queue ORDER BY taken_us) AS gap_us
    FROM arrivals
)
SELECT content, correlation_id AS "correlationId", jms_type AS "jmsType", message_id AS "messageId", queue,
       enqueued_at <= TIMESTAMPTZ '2024-01-11 00:00:00+00' AS backlog
FROM gaps
QUALIFY max(gap_us) OVER (PARTITION BY queue ORDER BY taken_us) <= 3000000
