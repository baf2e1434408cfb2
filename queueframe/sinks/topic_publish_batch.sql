SELECT '[' || concat_ws(',', coalesce(CAST(doc_id AS varchar), 'null'), coalesce(text, 'null')) || ']' AS content,
       CAST(NULL AS varchar) AS "correlationId", CAST(NULL AS varchar) AS "jmsType", 'topic://docs' AS queue
FROM documents
