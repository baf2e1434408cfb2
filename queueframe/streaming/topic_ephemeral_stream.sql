SELECT DISTINCT session_id, content, correlation_id AS "correlationId", jms_type AS "jmsType", message_id AS "messageId", queue
FROM messages JOIN subscriptions
  ON queue = topic AND enqueued_at >= started_at AND (stopped_at IS NULL OR enqueued_at < stopped_at)
WHERE coalesce(client_id, '') = '' AND body_kind = 'text'
