WITH bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS body
    FROM messages WHERE queue = 'queue://orders' AND message_id NOT IN (SELECT message_id FROM acks)
), parsed AS (
    SELECT *,
           CASE WHEN json_type(body, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.order_id' AS bigint) END AS order_no,
           CASE WHEN json_type(body, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.account_id' AS bigint) END AS account_no,
           CASE WHEN json_type(body, '$.total_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.total_cents' AS bigint) END AS cents,
           CASE WHEN body_kind <> 'text' THEN 'not_text' WHEN body IS NULL THEN 'malformed'
                WHEN order_no IS NULL OR account_no IS NULL OR cents IS NULL THEN 'incomplete' ELSE 'ok' END AS status
    FROM bodies
)
SELECT message_id, status, IF(status = 'ok', order_no, NULL) AS order_id, IF(status = 'ok', account_no, NULL) AS account_id,
       IF(status = 'ok', cents, NULL) AS total_cents,
       IF(status = 'ok', CASE WHEN json_type(body, '$.currency') = 'VARCHAR' THEN body ->> '$.currency' END, NULL) AS currency,
       CAST(timezone('UTC', enqueued_at) AS date) AS day
FROM parsed
