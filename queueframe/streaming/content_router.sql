SELECT DISTINCT message_id AS source_id,
       coalesce('topic://' || nullif(to_topic, ''), 'queue://' || nullif(to_queue, ''), 'topic://sample_topic') AS queue,
       content, correlation_id, messages.jms_type
FROM messages JOIN routes ON from_queue = messages.queue AND (routes.jms_type IS NULL OR routes.jms_type = messages.jms_type)
WHERE body_kind = 'text'
