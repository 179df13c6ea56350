-- Every page response with its outcome and API code.
-- uses: page_documents, page_projection
SELECT *, CASE
        WHEN error IS NOT NULL THEN 'transport'
        WHEN doc IS NULL THEN 'decode'
        WHEN response_id IN (SELECT response_id FROM page_projection) THEN 'ok'
        ELSE 'no_revision'
    END AS outcome,
    CASE WHEN json_type(doc, '$.error.code') = 'VARCHAR' THEN doc ->> '$.error.code' END AS api_code
FROM page_documents
