-- Without the reader's number, which depends on a hash.
SELECT DISTINCT message_id AS "messageId", content
FROM messages
WHERE queue = 'queue://orders' AND body_kind = 'text' AND message_id NOT IN (SELECT message_id FROM acks)
