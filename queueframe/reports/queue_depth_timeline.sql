WITH stays AS (
    SELECT message_id, queue, enqueued_at, IF(min(acked_at) < enqueued_at, enqueued_at, min(acked_at)) AS left_at
    FROM messages LEFT JOIN acks USING (message_id)
    WHERE starts_with(queue, 'queue://') GROUP BY message_id, queue, enqueued_at
), hours AS (
    SELECT queue, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end
    FROM (SELECT queue, unnest(range(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-01-31 00:00:00+00',
                                     INTERVAL 1 HOUR)) AS hour_start
          FROM (SELECT DISTINCT queue FROM stays))
)
SELECT queue, hour_start,
       count(*) FILTER (enqueued_at >= hour_start AND enqueued_at < hour_end) AS entered,
       count(*) FILTER (left_at >= hour_start AND left_at < hour_end) AS departed,
       count(*) FILTER (enqueued_at < hour_end AND (left_at IS NULL OR left_at >= hour_end)) AS depth
FROM hours JOIN stays USING (queue) GROUP BY queue, hour_start
