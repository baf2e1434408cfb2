WITH failed AS (
    SELECT message_id, max(rolled_back_at) OVER (PARTITION BY message_id) AS last_failed_at,
           IF(error_text IS NULL, '(none)', regexp_replace(split_part(error_text, chr(10), 1), '[0-9]+', '#', 'g')) AS error_kind
    FROM (SELECT DISTINCT * FROM rollbacks)
)
SELECT queue, error_kind, count(*) AS failures, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (last_acked_at > last_failed_at) AS recovered
FROM failed
JOIN (SELECT DISTINCT message_id, queue FROM messages) USING (message_id)
LEFT JOIN (SELECT message_id, max(acked_at) AS last_acked_at FROM acks GROUP BY message_id) USING (message_id)
GROUP BY queue, error_kind
