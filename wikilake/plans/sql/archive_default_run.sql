-- uses: listing_batches, listing_decode, final_responses, page_projection
WITH read AS (
    SELECT run_id, ns_ord, batch_no, fault, coalesce(sum(entry_count) OVER earlier, 0) AS before
    FROM listing_batches
    WHERE run_id = (SELECT min(run_id) FROM listing_responses) AND namespace = 0
    WINDOW earlier AS (
        PARTITION BY ns_ord ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY before < 100 AND coalesce(bool_and(has_cursor) OVER earlier, true)
)
SELECT p.* EXCLUDE (response_id, run_id) REPLACE (0 AS namespace)
FROM read
JOIN listing_decode USING (run_id, ns_ord, batch_no)
JOIN final_responses USING (run_id, title)
JOIN page_projection p USING (response_id)
WHERE before + pos < 100 AND ns_ord < ALL (SELECT ns_ord FROM read WHERE fault IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY ns_ord DESC, batch_no DESC, pos DESC) = 1
