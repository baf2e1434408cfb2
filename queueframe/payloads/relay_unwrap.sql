WITH cut AS (
    SELECT DISTINCT message_id,
           regexp_extract(content, '(?s)^\[(.*),([^,]*),([^,]*),([^,]*),([^,]*)\]$', ['body', 'cause', 'type', 'id', 'source']) AS pieces
    FROM messages
    WHERE queue = 'topic://invoices.relay' AND body_kind = 'text'
      AND starts_with(content, '[') AND ends_with(content, ']') AND len(string_split(content, ',')) >= 5
)
SELECT message_id AS relay_id, nullif(pieces.body, 'null') AS content, nullif(pieces.cause, 'null') AS "correlationId",
       nullif(pieces.type, 'null') AS "jmsType", nullif(pieces.id, 'null') AS "messageId", nullif(pieces.source, 'null') AS queue
FROM cut
