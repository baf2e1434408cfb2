SELECT message_id, correlation_id,
       row_number() OVER sending AS position,
       count(*) OVER (PARTITION BY correlation_id) AS size,
       row_number() OVER sending <> row_number() OVER arrival AS displaced
FROM (SELECT DISTINCT * FROM messages WHERE correlation_id <> '')
WINDOW sending AS (PARTITION BY correlation_id ORDER BY coalesce(sent_at, enqueued_at), message_id),
       arrival AS (PARTITION BY correlation_id ORDER BY enqueued_at, message_id)
