-- uses: listing_batches, run_settings
WITH judged AS (
    SELECT run_id, ns_ord, batch_no, namespace,
        (sum(entry_count) OVER (PARTITION BY run_id, ns_ord ORDER BY batch_no)
            - entry_count)::BIGINT AS entries_before,
        entry_count,
        CASE WHEN page_limit > 0 THEN least(entry_count, page_limit - entries_before)
            ELSE entry_count END AS kept,
        coalesce(fault, CASE
            WHEN NOT has_cursor THEN 'complete'
            WHEN entries_before + entry_count >= page_limit THEN 'limit'
        END) AS ending
    FROM listing_batches JOIN run_settings USING (run_id)
    WHERE list_contains(namespaces, namespace)
)
SELECT * FROM judged b
WHERE NOT EXISTS (
    SELECT 1 FROM judged earlier
    WHERE earlier.run_id = b.run_id AND earlier.ns_ord = b.ns_ord
        AND earlier.batch_no < b.batch_no AND earlier.ending IS NOT NULL
)
