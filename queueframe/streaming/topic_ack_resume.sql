WITH durable AS (
    SELECT topic, client_id, min(started_at) AS began FROM subscriptions WHERE client_id <> '' GROUP BY ALL
)
SELECT DISTINCT client_id, message_id AS "messageId", queue, content
FROM messages JOIN durable ON queue = topic AND enqueued_at >= began
ANTI JOIN acks USING (message_id, client_id)
WHERE body_kind = 'text'
