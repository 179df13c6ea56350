-- uses: page_documents
WITH RECURSIVE nodes AS (
    SELECT run_id, response_id, []::VARCHAR[] AS keys, doc::JSON AS value, false AS is_member
    FROM page_documents
    UNION ALL
    SELECT run_id, response_id,
        CASE WHEN key IS NULL THEN keys WHEN keys = ['query', 'pages'] THEN keys || ['<id>']
            ELSE keys || [key] END,
        child, key IS NOT NULL
    FROM (
        SELECT *, unnest(json_keys(value)) AS key,
            unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS child
        FROM nodes
    )
), counted AS (
    SELECT run_id, array_to_string(keys, '.') AS path, CASE
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(value), 'NULL'))
        END AS json_type,
        count(DISTINCT response_id) AS responses
    FROM nodes
    WHERE is_member
    GROUP BY ALL
)
SELECT *, min(run_id) OVER (PARTITION BY path, json_type) AS first_run_id FROM counted
