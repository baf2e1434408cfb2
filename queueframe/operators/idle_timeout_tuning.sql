WITH arrivals AS (
    SELECT DISTINCT message_id, queue, enqueued_at, coalesce(strlen(content), 0) AS bytes FROM messages
), trials AS (
    SELECT *, unnest([1000, 2000, 3000]) AS timeout_ms FROM arrivals
), marked AS (
    SELECT *, epoch_us(enqueued_at) - epoch_us(lag(enqueued_at) OVER (PARTITION BY queue, timeout_ms ORDER BY enqueued_at)) AS gap_us
    FROM trials
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > timeout_ms * 1000) OVER (PARTITION BY queue, timeout_ms ORDER BY enqueued_at) AS burst FROM marked
), batches AS (
    SELECT queue, timeout_ms, burst, count(*) AS messages, sum(bytes) AS bytes,
           (epoch_us(max(enqueued_at)) - epoch_us(min(enqueued_at))) // 1000 AS span_ms
    FROM numbered GROUP BY ALL
)
SELECT queue, timeout_ms, count(*) AS batches, max(messages) AS max_messages,
       CAST(max(bytes) AS bigint) AS max_bytes, max(span_ms) AS max_span_ms
FROM batches GROUP BY ALL
