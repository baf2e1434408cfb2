WITH spelled AS (
    SELECT outbox_id, hex(digest) AS digest_text,
           'WrappedArray(' || array_to_string(list_transform(tags, lambda tag: coalesce(tag, 'null')), ', ') || ')' AS tags_text,
           CASE WHEN ship_to IS NOT NULL
                THEN '[' || coalesce(ship_to.city, 'null') || ',' || coalesce(CAST(ship_to.zone AS varchar), 'null') || ']'
           END AS ship_text
    FROM outbox
)
SELECT outbox_id,
       '[' || concat_ws(',', coalesce(CAST(outbox_id AS varchar), 'null'),
                             coalesce(tags_text, 'null'),
                             coalesce(ship_text, 'null'),
                             coalesce(digest_text, 'null')) || ']' AS content
FROM spelled
