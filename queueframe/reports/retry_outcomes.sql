WITH failed AS (
    SELECT message_id, count(*) AS failures, max(rolled_back_at) AS last_failed_at
    FROM (SELECT DISTINCT * FROM rollbacks) GROUP BY message_id
), fates AS (
    SELECT queue, failures, EXISTS (FROM acks WHERE acks.message_id = failed.message_id AND acked_at > last_failed_at) AS got_through
    FROM failed JOIN (SELECT DISTINCT message_id, queue FROM messages) USING (message_id)
)
SELECT queue, failures,
       (SELECT count(*) FROM fates AS other WHERE other.queue = fates.queue AND other.failures >= fates.failures) AS reached,
       count(*) FILTER (got_through) AS recovered
FROM fates GROUP BY queue, failures
