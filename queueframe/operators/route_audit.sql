WITH RECURSIVE rules AS (
    SELECT route_id, from_queue, jms_type,
           coalesce('topic://' || nullif(to_topic, ''), 'queue://' || nullif(to_queue, ''), 'topic://sample_topic') AS target,
           coalesce(to_topic, '') = '' AND coalesce(to_queue, '') = '' AS no_target
    FROM routes
), walks AS (
    SELECT route_id, jms_type, target AS reached FROM rules
    UNION
    SELECT walks.route_id, walks.jms_type, target
    FROM walks JOIN rules ON from_queue = reached AND (rules.jms_type IS NULL OR rules.jms_type = walks.jms_type)
)
SELECT route_id, target,
       (SELECT count(DISTINCT message_id) FROM messages
        WHERE body_kind = 'text' AND queue = this.from_queue
          AND (this.jms_type IS NULL OR messages.jms_type = this.jms_type)) AS messages,
       no_target,
       EXISTS (FROM rules AS other
               WHERE other.from_queue = this.from_queue AND other.target = this.target
                 AND ((other.jms_type IS NULL AND this.jms_type IS NOT NULL)
                      OR (other.jms_type IS NOT DISTINCT FROM this.jms_type AND other.route_id < this.route_id))) AS redundant,
       EXISTS (FROM walks WHERE walks.route_id = this.route_id AND reached = this.from_queue) AS on_ring
FROM rules AS this
