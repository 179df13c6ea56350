-- uses: page_documents
WITH members AS (
    SELECT response_id, run_id, fetched_at,
        unnest(json_keys(doc, '$.query.pages')) AS key,
        unnest(json_extract(doc, '$.query.pages.*')) AS page
    FROM page_documents
)
SELECT response_id, run_id,
    coalesce((page ->> '/pageid')::BIGINT, 0) AS page_id,
    coalesce((page ->> '/ns')::INT, 0) AS namespace,
    coalesce(page ->> '/title', '') AS title,
    coalesce(page ->> '/revisions/0/slots/main/*', '') AS text,
    coalesce((page ->> '/revisions/0/revid')::BIGINT, 0) AS rev_id,
    coalesce((page ->> '/revisions/0/parentid')::BIGINT, 0) AS parent_id,
    coalesce(page ->> '/revisions/0/timestamp', '') AS rev_timestamp,
    coalesce(page ->> '/revisions/0/sha1', '') AS rev_sha1,
    coalesce((page ->> '/revisions/0/size')::BIGINT, 0) AS rev_size,
    coalesce(page ->> '/revisions/0/slots/main/contentmodel', '') AS content_model,
    coalesce(page ->> '/revisions/0/slots/main/contentformat', '') AS content_format,
    strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%SZ') AS retrieved_at
FROM members
WHERE json_array_length(page, '/revisions') > 0
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY page_id, key) = 1
