SELECT '[' || concat_ws(',', coalesce(CAST(outbox_id AS varchar), 'null'), coalesce(event_type, 'null')) || ']' AS content,
       coalesce('topic://' || nullif(to_topic, ''), 'queue://' || nullif(to_queue, ''), 'topic://sample_topic') AS queue
FROM outbox
