WITH durable AS (
    SELECT topic, client_id, min(started_at) AS began FROM subscriptions WHERE client_id <> '' GROUP BY ALL
), owed AS (
    SELECT message_id FROM messages JOIN durable ON topic = queue AND began <= enqueued_at
    ANTI JOIN acks USING (message_id, client_id)
)
SELECT DISTINCT message_id, queue,
       CASE WHEN IF(starts_with(queue, 'topic://'), message_id NOT IN (SELECT message_id FROM owed),
                    message_id IN (SELECT message_id FROM acks)) THEN 'consumed'
            WHEN enqueued_at + to_hours(retention_hours) < TIMESTAMPTZ '2024-01-31 00:00:00+00' THEN 'expired'
            ELSE 'kept' END AS outcome
FROM messages LEFT JOIN destinations USING (queue)
