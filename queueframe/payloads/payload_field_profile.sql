WITH bodies AS (
    SELECT DISTINCT message_id, queue, enqueued_at, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS body
    FROM messages WHERE body_kind = 'text'
), fields AS (
    SELECT queue, enqueued_at, unnest(json_keys(body)) AS field, unnest(json_type(body, '$.*')) AS kind FROM bodies
)
SELECT queue, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(enqueued_at) AS first_at, max(enqueued_at) AS last_at
FROM fields GROUP BY ALL
