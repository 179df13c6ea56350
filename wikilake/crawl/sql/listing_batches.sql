-- One row per batch, decoded. Text after the JSON value is allowed for if it holds no brace.
WITH cut AS (
    SELECT DISTINCT *, regexp_extract(body, '(?s)^[ \t\r\n]*(\{.*\}|null)', 1) AS value
    FROM listing_responses
), parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM cut
), judged AS (
    SELECT *, CASE
        WHEN error IS NOT NULL THEN 'transport'
        WHEN status IS DISTINCT FROM 200 THEN 'status'
        WHEN doc IS NULL
            OR json_type(doc, '$.continue') NOT IN ('OBJECT', 'NULL')
            OR json_type(doc, '$.query') NOT IN ('OBJECT', 'NULL')
            OR json_type(doc, '$.query.allpages') NOT IN ('ARRAY', 'NULL')
            OR NOT list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.query.allpages[*]'))
            OR NOT list_has_all(
                ['BIGINT', 'UBIGINT', 'NULL'],
                json_type(doc, '$.query.allpages[*].pageid')
                    || json_type(doc, '$.query.allpages[*].ns'))
            THEN 'decode'
    END AS fault
    FROM parsed
)
SELECT run_id, ns_ord, batch_no, namespace, sent_continue, sent_apcontinue, fetched_at, fault,
    CASE WHEN fault IS NULL THEN doc END AS good_doc,
    CASE WHEN json_type(good_doc, '$.error.code') = 'VARCHAR'
        THEN good_doc ->> '$.error.code' END AS api_code,
    nullif(good_doc ->> '$.continue.continue', '') AS next_continue,
    next_continue IS NOT NULL AS has_cursor,
    CASE WHEN has_cursor
        THEN coalesce(good_doc ->> '$.continue.apcontinue', '') END AS next_apcontinue,
    coalesce(json_extract(good_doc, '$.query.allpages[*]'), []) AS items,
    len(items) AS entry_count
FROM judged
