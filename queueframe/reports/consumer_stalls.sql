WITH handled AS (
    SELECT queue, enqueued_at, greatest(min(acked_at), enqueued_at) AS left_at
    FROM messages JOIN acks USING (message_id)
    WHERE starts_with(queue, 'queue://') GROUP BY message_id, queue, enqueued_at
), departures AS (
    SELECT queue, left_at AS resumed_at,
           greatest(lag(left_at) OVER (PARTITION BY queue ORDER BY left_at),
                    min(min(enqueued_at)) OVER (PARTITION BY queue ORDER BY left_at DESC)) AS stalled_at
    FROM handled GROUP BY queue, left_at
)
SELECT queue, stalled_at, resumed_at, (epoch_us(resumed_at) - epoch_us(stalled_at)) // 1000 AS stalled_ms
FROM departures WHERE epoch_us(resumed_at) - epoch_us(stalled_at) > 3600000000
