SELECT outbox_id,
       '[' || concat_ws(',', coalesce(CAST(outbox_id AS varchar), 'null'),
                             coalesce(event_type, 'null'),
                             coalesce(CAST(amount AS varchar), 'null'),
                             coalesce(note, 'null')) || ']' AS content
FROM outbox
WHERE '[' || outbox_id NOT IN (
    SELECT split_part(content, ',', 1) FROM messages
    WHERE queue = 'queue://exports' AND body_kind = 'text' AND contains(content, ','))
