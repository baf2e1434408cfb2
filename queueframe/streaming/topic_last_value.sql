SELECT queue, correlation_id, message_id, content, coalesce(sent_at, enqueued_at) AS value_at
FROM messages WHERE starts_with(queue, 'topic://') AND body_kind = 'text' AND correlation_id <> ''
QUALIFY row_number() OVER (PARTITION BY queue, correlation_id ORDER BY value_at DESC, message_id DESC) = 1
