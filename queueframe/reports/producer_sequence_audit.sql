WITH numbered AS (
    SELECT DISTINCT message_id, enqueued_at, regexp_replace(message_id, ':[0-9]+$', '') AS producer,
           CAST(regexp_extract(message_id, '[0-9]+$') AS bigint) AS number
    FROM messages WHERE regexp_matches(message_id, ':[0-9]{1,18}$')
), compared AS (
    SELECT *, max(number) OVER (PARTITION BY producer ORDER BY epoch_us(enqueued_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
    FROM numbered
)
SELECT producer, count(*) AS messages, min(number) AS first_no, max(number) AS last_no,
       max(number) - min(number) + 1 - count(DISTINCT number) AS missing, count(*) FILTER (highest > number) AS overtaken
FROM compared GROUP BY producer
