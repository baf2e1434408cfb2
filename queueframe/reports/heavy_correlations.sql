SELECT correlation_id, count(DISTINCT message_id) AS messages
FROM messages WHERE correlation_id <> '' GROUP BY correlation_id
QUALIFY 1000 * count(DISTINCT message_id) >= sum(count(DISTINCT message_id)) OVER ()
