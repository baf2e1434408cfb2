SELECT DISTINCT message_id, queue, body_kind, body_kind = 'text' AS accepted FROM messages
