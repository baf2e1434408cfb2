WITH cut AS (
    SELECT message_id, coalesce(regexp_full_match(content, pattern), false) AS parsed,
           regexp_extract(content, '(?s)^\[([^,]*),([^,]*),([^,]*),(.*)\]$', ['id', 'type', 'amount', 'note']) AS fields
    FROM (SELECT DISTINCT *, '(?s)\[[0-9]{1,18},[^,]*,(null|-?[0-9]{1,10}\.[0-9]{2}),.*\]' AS pattern
          FROM messages WHERE queue = 'queue://exports' AND body_kind = 'text')
)
SELECT message_id, parsed,
       CAST(IF(parsed, fields.id, NULL) AS bigint) AS outbox_id,
       IF(parsed, nullif(fields.type, 'null'), NULL) AS event_type,
       CAST(IF(parsed, nullif(fields.amount, 'null'), NULL) AS decimal(12,2)) AS amount,
       IF(parsed, nullif(fields.note, 'null'), NULL) AS note
FROM cut
