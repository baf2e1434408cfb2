WITH latest AS (
    SELECT message_id, count(*) OVER (PARTITION BY message_id) AS failures, error_text AS last_error
    FROM (SELECT DISTINCT * FROM rollbacks)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY rolled_back_at DESC, error_text DESC NULLS LAST) = 1
)
SELECT DISTINCT message_id AS source_id, queue AS source_queue, content, failures, last_error
FROM messages JOIN latest USING (message_id)
WHERE starts_with(queue, 'queue://') AND failures >= 7 AND message_id NOT IN (SELECT message_id FROM acks)
