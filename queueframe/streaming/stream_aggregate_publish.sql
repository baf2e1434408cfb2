SELECT queue, jms_type, count(DISTINCT message_id) AS messages FROM messages GROUP BY queue, jms_type
