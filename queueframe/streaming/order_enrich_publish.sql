WITH bodies AS (
    SELECT DISTINCT message_id, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS body
    FROM messages WHERE queue = 'queue://orders' AND body_kind = 'text'
), placed AS (
    SELECT message_id,
           CASE WHEN json_type(body, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.order_id' AS bigint) END AS order_id,
           CASE WHEN json_type(body, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.account_id' AS bigint) END AS account_id
    FROM bodies
)
SELECT message_id AS "correlationId",
       '[' || concat_ws(',', coalesce(CAST(order_id AS varchar), 'null'),
                             coalesce(CAST(account_id AS varchar), 'null'),
                             coalesce(account_name, 'null'),
                             coalesce(tier, 'null')) || ']' AS content,
       'topic://orders.enriched' AS queue
FROM placed LEFT JOIN accounts USING (account_id) WHERE order_id IS NOT NULL
