WITH bodies AS (
    SELECT DISTINCT message_id, queue, enqueued_at, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS body
    FROM messages WHERE queue IN ('queue://orders', 'queue://payments') AND body_kind = 'text'
), parsed AS (
    SELECT *,
           CASE WHEN json_type(body, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.order_id' AS bigint) END AS order_id,
           CASE WHEN json_type(body, '$.total_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.total_cents' AS bigint) END AS total_cents,
           CASE WHEN json_type(body, '$.paid_cents') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.paid_cents' AS bigint) END AS cents
    FROM bodies
), placed AS (
    SELECT order_id, total_cents FROM parsed WHERE queue = 'queue://orders' AND order_id IS NOT NULL AND total_cents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY enqueued_at, message_id) = 1
), paid AS (
    SELECT order_id, count(*) AS times, CAST(sum(cents) AS bigint) AS cents
    FROM parsed WHERE queue = 'queue://payments' AND order_id IS NOT NULL AND cents IS NOT NULL GROUP BY order_id
)
SELECT order_id, total_cents, coalesce(times, 0) AS payments, coalesce(cents, 0) AS paid_cents,
       CASE WHEN total_cents IS NULL THEN 'no_order' WHEN times IS NULL THEN 'unpaid'
            WHEN cents < total_cents THEN 'short' WHEN cents = total_cents THEN 'paid' ELSE 'over' END AS status
FROM placed FULL JOIN paid USING (order_id)
