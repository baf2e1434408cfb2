-- Without the message ids, which are new on every run.
SELECT '[' || concat_ws(',', coalesce(event_type, 'null'),
                             coalesce(CAST(amount AS varchar), 'null'),
                             coalesce(CAST(urgent AS varchar), 'null')) || ']' AS content,
       CAST(NULL AS varchar) AS "correlationId", CAST(NULL AS varchar) AS "jmsType", 'queue://out' AS queue
FROM outbox
