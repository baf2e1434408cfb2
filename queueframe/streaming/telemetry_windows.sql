WITH readings AS (
    SELECT DISTINCT message_id, queue, split_part(content, ',', 1) AS device, split_part(content, ',', 2) AS metric,
           CAST(split_part(content, ',', 3) AS decimal(11,2)) AS value,
           time_bucket(INTERVAL 1 HOUR, coalesce(sent_at, enqueued_at), 'UTC') AS hour_start
    FROM messages
    WHERE starts_with(queue, 'topic://telemetry.') AND body_kind = 'text'
      AND regexp_full_match(content, '[^,]+,[^,]+,-?[0-9]{1,9}(\.[0-9]{1,2})?')
)
SELECT queue, metric, hour_start, count(*) AS readings, count(DISTINCT device) AS devices,
       min(value) AS low, max(value) AS high, CAST(sum(value) AS decimal(21,2)) AS total
FROM readings GROUP BY ALL
