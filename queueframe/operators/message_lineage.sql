WITH RECURSIVE nodes AS (
    SELECT DISTINCT message_id, queue, nullif(nullif(correlation_id, ''), message_id) AS parent FROM messages
), tree AS (
    SELECT message_id, message_id AS root_id, queue AS root_queue, 0 AS depth
    FROM nodes WHERE parent IS NULL OR parent NOT IN (SELECT message_id FROM nodes)
    UNION ALL
    SELECT nodes.message_id, root_id, root_queue, depth + 1 FROM tree JOIN nodes ON nodes.parent = tree.message_id
)
SELECT message_id, root_id, root_queue, depth FROM nodes LEFT JOIN tree USING (message_id)
