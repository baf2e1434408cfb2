WITH bodies AS (
    SELECT event_type, CASE WHEN json_valid(props) AND regexp_matches(props, '^\s*\{') THEN props END AS body FROM events
)
SELECT event_type AS "jmsType", count(*) AS messages,
       CAST(sum(CASE WHEN json_type(body, '$.k') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.k' AS bigint) END) AS bigint) AS total_k
FROM bodies GROUP BY event_type
