WITH expected AS (
    SELECT DISTINCT message_id,
           '[' || concat_ws(',', coalesce(content, 'null'),
                                 coalesce(correlation_id, 'null'),
                                 coalesce(jms_type, 'null'),
                                 coalesce(message_id, 'null'),
                                 coalesce(queue, 'null')) || ']' AS body
    FROM messages WHERE queue = 'queue://invoices' AND body_kind = 'text'
), relayed AS (
    SELECT DISTINCT message_id AS relay_id, content AS body
    FROM messages WHERE queue = 'topic://invoices.relay' AND body_kind = 'text'
)
SELECT message_id, CASE count(relay_id) WHEN 0 THEN 'lost' WHEN 1 THEN 'once' ELSE 'repeated' END AS status,
       count(relay_id) AS copies
FROM expected LEFT JOIN relayed USING (body) GROUP BY message_id
UNION ALL
SELECT relay_id, 'unexpected', 1 FROM relayed ANTI JOIN expected USING (body)
