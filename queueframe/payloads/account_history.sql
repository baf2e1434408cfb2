WITH bodies AS (
    SELECT DISTINCT message_id, enqueued_at, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content END AS body
    FROM messages WHERE queue = 'queue://accounts.changes' AND body_kind = 'text'
), parsed AS (
    SELECT message_id, enqueued_at,
           CASE WHEN json_type(body, '$.op') = 'VARCHAR' THEN body ->> '$.op' END AS op,
           CASE WHEN json_type(body, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.account_id' AS bigint) END AS account_id,
           CASE WHEN json_type(body, '$.version') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.version' AS bigint) END AS version,
           CASE WHEN json_type(body, '$.account_name') = 'VARCHAR' THEN body ->> '$.account_name' END AS account_name,
           CASE WHEN json_type(body, '$.tier') = 'VARCHAR' THEN body ->> '$.tier' END AS tier
    FROM bodies
), changes AS (
    SELECT * FROM parsed WHERE op IN ('upsert', 'delete') AND account_id IS NOT NULL AND version IS NOT NULL
), kept AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY account_id, version ORDER BY enqueued_at DESC, message_id DESC) = 1
)
SELECT account_id, version AS from_version, lead(version) OVER (PARTITION BY account_id ORDER BY version) AS to_version,
       account_name, tier
FROM kept QUALIFY op = 'upsert'
