SELECT props AS content, CAST(user_id AS varchar) AS "correlationId", event_type AS "jmsType",
       'ID:' || event_id AS "messageId", 'queue://events' AS queue
FROM events
