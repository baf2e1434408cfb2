WITH fronts AS (
    SELECT *, max(sent_at) OVER (PARTITION BY queue ORDER BY epoch_us(enqueued_at)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM (SELECT DISTINCT * FROM messages)
)
SELECT message_id, queue, frontier, (epoch_us(frontier) - epoch_us(sent_at)) // 1000 AS behind_ms
FROM fronts WHERE epoch_us(frontier) - epoch_us(sent_at) > 600000000
