WITH sent AS (
    SELECT DISTINCT message_id, queue, correlation_id, epoch_us(enqueued_at) AS at_us FROM messages
)
SELECT request.message_id AS request_id, count(reply.message_id) AS replies,
       first(reply.message_id ORDER BY reply.at_us, reply.message_id) AS reply_id,
       min(reply.at_us - request.at_us) // 1000 AS wait_ms
FROM (FROM sent WHERE queue = 'queue://quotes.request') AS request
LEFT JOIN (FROM sent WHERE queue <> 'queue://quotes.request') AS reply
  ON reply.correlation_id = request.message_id AND reply.at_us - request.at_us BETWEEN 0 AND 30000000
GROUP BY request.message_id
