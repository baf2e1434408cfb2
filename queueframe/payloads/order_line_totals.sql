WITH bodies AS (
    SELECT message_id, enqueued_at, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS body
    FROM messages WHERE queue = 'queue://orders' AND body_kind = 'text'
), firsts AS (
    SELECT body, CASE WHEN json_type(body, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.order_id' AS bigint) END AS order_id
    FROM bodies
    QUALIFY order_id IS NOT NULL AND row_number() OVER (PARTITION BY order_id ORDER BY enqueued_at, message_id) = 1
), lines AS (
    SELECT order_id,
           CASE WHEN json_type(line, '$.sku') = 'VARCHAR' THEN line ->> '$.sku' END AS sku,
           CASE WHEN json_type(line, '$.qty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(line ->> '$.qty' AS bigint) END AS qty,
           CASE WHEN json_type(line, '$.unit_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(line ->> '$.unit_cents' AS bigint) END AS unit_cents
    FROM (SELECT order_id, unnest(json_extract(body, '$.lines[*]')) AS line FROM firsts)
)
SELECT sku, count(DISTINCT order_id) AS orders, CAST(sum(qty) AS bigint) AS units,
       CAST(sum(qty * unit_cents) AS bigint) AS value_cents
FROM lines WHERE sku IS NOT NULL AND qty IS NOT NULL AND unit_cents IS NOT NULL GROUP BY sku
