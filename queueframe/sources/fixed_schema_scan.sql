SELECT DISTINCT content, correlation_id AS "correlationId", jms_type AS "jmsType", message_id AS "messageId", queue
FROM messages
WHERE starts_with(queue, 'queue://') AND body_kind = 'text' AND message_id NOT IN (SELECT message_id FROM acks)
