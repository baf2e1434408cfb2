WITH spelled AS (
    SELECT *,
           regexp_replace(strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f'), '(\.\d+?)0*$', '\1') AS created_text,
           CASE WHEN isnan(weight) THEN 'NaN'
                WHEN isinf(weight) THEN IF(weight > 0, 'Infinity', '-Infinity')
                WHEN weight = 0 OR (abs(weight) >= 0.001 AND abs(weight) < 10000000) THEN CAST(weight AS varchar)
                ELSE regexp_replace(
                    list_filter(list_transform(range(1, 17), lambda decimals: printf('%.' || decimals || 'e', weight)),
                                lambda text: CAST(text AS double) = weight)[1],
                    'e\+?(-?)0*', 'E\1')
           END AS weight_text
    FROM outbox
)
SELECT outbox_id,
       '[' || concat_ws(',', coalesce(CAST(outbox_id AS varchar), 'null'),
                             coalesce(CAST(account_id AS varchar), 'null'),
                             coalesce(event_type, 'null'),
                             coalesce(CAST(amount AS varchar), 'null'),
                             coalesce(weight_text, 'null'),
                             coalesce(CAST(urgent AS varchar), 'null'),
                             coalesce(CAST(due_on AS varchar), 'null'),
                             coalesce(created_text, 'null'),
                             coalesce(note, 'null')) || ']' AS content
FROM spelled
