-- One row per page response, with its JSON value if it arrived and is well-formed. Text after the
-- value is allowed for if it holds no brace.
WITH cut AS (
    SELECT DISTINCT *, regexp_extract(body, '(?s)^[ \t\r\n]*(\{.*\}|null)', 1) AS value
    FROM page_responses
), parsed AS MATERIALIZED (
    SELECT *, CASE WHEN error IS NULL AND json_valid(value) THEN value END AS j FROM cut
)
SELECT * EXCLUDE (value, j), CASE
    WHEN list_has_all(
        ['OBJECT', 'NULL'],
        [json_type(j, '$.query'), json_type(j, '$.query.pages')]
            || json_type(j, '$.query.pages.*')
            || json_type(j, '$.query.pages.*.revisions[*]')
            || json_type(j, '$.query.pages.*.revisions[*].slots')
            || json_type(j, '$.query.pages.*.revisions[*].slots.main'))
    AND list_has_all(['ARRAY', 'NULL'], json_type(j, '$.query.pages.*.revisions'))
    AND list_has_all(
        ['BIGINT', 'UBIGINT', 'NULL'],
        json_type(j, '$.query.pages.*.pageid')
            || json_type(j, '$.query.pages.*.ns')
            || json_type(j, '$.query.pages.*.revisions[*].revid')
            || json_type(j, '$.query.pages.*.revisions[*].parentid')
            || json_type(j, '$.query.pages.*.revisions[*].size'))
    THEN j
END AS doc
FROM parsed
