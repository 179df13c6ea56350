WITH pool AS (
    SELECT 'archive_pages' AS source, 0 AS source_id, page_id, rev_id, text FROM archive_pages
    UNION SELECT 'snapshot_pages', snapshot_id, page_id, rev_id, text FROM snapshot_pages
    UNION SELECT 'page_records', record_id, page_id, rev_id, text FROM page_records
), marked AS (
    SELECT *, EXISTS (
        FROM page_revisions r
        WHERE r.page_id = pool.page_id AND r.rev_id = pool.rev_id AND r.rev_sha1 IS NULL
    ) AS is_hidden
    FROM pool WHERE text != ''
)
SELECT source, source_id, page_id, rev_id, if(is_hidden, 'hidden', 'same_text') AS reason,
    strlen(text) AS removed_bytes
FROM marked
QUALIFY bool_or(is_hidden) OVER (PARTITION BY page_id, text)
