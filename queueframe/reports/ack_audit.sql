WITH given AS (
    SELECT DISTINCT * FROM acks
), findings AS (
    SELECT message_id, 'unknown_message' AS finding FROM given ANTI JOIN messages USING (message_id)
    UNION
    SELECT message_id, 'before_arrival' FROM given JOIN messages USING (message_id) WHERE acked_at < enqueued_at
    UNION
    SELECT message_id, 'repeated' FROM given GROUP BY message_id, client_id HAVING count(*) > 1
    UNION
    SELECT message_id, 'several_clients' FROM given JOIN messages USING (message_id)
    WHERE starts_with(queue, 'queue://') GROUP BY message_id HAVING count(DISTINCT [client_id]) > 1
)
SELECT message_id, finding, count(*) AS ack_count FROM findings JOIN given USING (message_id) GROUP BY ALL
