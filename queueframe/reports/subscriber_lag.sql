WITH durable AS (
    SELECT topic, client_id, min(started_at) AS began FROM subscriptions WHERE client_id <> '' GROUP BY ALL
), due AS (
    SELECT DISTINCT topic, client_id, message_id, enqueued_at,
           EXISTS (FROM acks WHERE acks.message_id = messages.message_id AND acks.client_id = durable.client_id) AS acked
    FROM durable LEFT JOIN messages ON queue = topic AND enqueued_at >= began
)
SELECT topic, client_id, count(message_id) AS due, count(message_id) FILTER (acked) AS acknowledged,
       count(message_id) FILTER (NOT acked) AS behind, min(enqueued_at) FILTER (NOT acked) AS oldest_open_at
FROM due GROUP BY topic, client_id
