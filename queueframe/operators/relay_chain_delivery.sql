WITH RECURSIVE rules AS (
    SELECT from_queue, jms_type, coalesce('topic://' || nullif(to_topic, ''), 'queue://' || nullif(to_queue, ''), 'topic://sample_topic') AS target
    FROM routes
), sent AS (
    SELECT DISTINCT message_id, queue, jms_type FROM messages WHERE body_kind = 'text'
), walks AS (
    SELECT DISTINCT queue AS origin, jms_type, queue AS destination, 0 AS hops FROM sent
    UNION
    SELECT origin, walks.jms_type, target, hops + 1
    FROM walks JOIN rules ON from_queue = destination AND (rules.jms_type IS NULL OR rules.jms_type = walks.jms_type)
    WHERE hops < (SELECT count(*) FROM rules)
), shortest AS (
    SELECT origin, jms_type, destination, min(hops) AS hops FROM walks WHERE destination <> origin GROUP BY ALL
)
SELECT message_id, destination, hops
FROM sent JOIN shortest ON origin = queue AND sent.jms_type IS NOT DISTINCT FROM shortest.jms_type
