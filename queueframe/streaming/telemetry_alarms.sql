WITH readings AS (
    SELECT DISTINCT message_id, split_part(content, ',', 1) AS device, coalesce(sent_at, enqueued_at) AS read_at,
           CAST(split_part(content, ',', 3) AS decimal(11,2)) AS value
    FROM messages
    WHERE starts_with(queue, 'topic://telemetry.') AND body_kind = 'text'
      AND regexp_full_match(content, '[^,]+,load,-?[0-9]{1,9}(\.[0-9]{1,2})?')
), stretches AS (
    SELECT *, count(*) FILTER (value <= 60) OVER (
        PARTITION BY device ORDER BY read_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS lows_before
    FROM readings
)
SELECT first(message_id ORDER BY read_at, message_id) FILTER (value >= 80) AS message_id, device,
       min(read_at) FILTER (value >= 80) AS opened_at, min(read_at) FILTER (value <= 60) AS closed_at,
       max(value) AS peak
FROM stretches GROUP BY device, lows_before HAVING max(value) >= 80
