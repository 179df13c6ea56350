-- uses: listing_batches
WITH judged AS (
    SELECT run_id, ns_ord, batch_no, fault, api_code, coalesce(page_limit, 100) AS page_cap,
        count(*) OVER so_far AS batches,
        (sum(entry_count) OVER so_far)::BIGINT AS entries,
        coalesce(fault, CASE
            WHEN NOT has_cursor THEN 'complete'
            WHEN entries >= page_cap THEN 'limit'
            WHEN lead(batch_no) OVER so_far IS NULL THEN 'cut_short'
        END) AS ending
    FROM listing_batches LEFT JOIN crawl_runs USING (run_id)
    WINDOW so_far AS (PARTITION BY run_id, ns_ord ORDER BY batch_no)
)
SELECT run_id, ns_ord, ending, batches, entries,
    CASE WHEN fault IS NOT NULL THEN 0 WHEN page_cap > 0 THEN least(entries, page_cap)
        ELSE entries END AS kept,
    batch_no AS last_batch_no, api_code
FROM judged
WHERE ending IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, ns_ord ORDER BY batch_no) = 1
