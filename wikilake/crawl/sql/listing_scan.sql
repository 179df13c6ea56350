-- uses: listing_batches
WITH RECURSIVE answers AS MATERIALIZED (
    SELECT * EXCLUDE (good_doc, items) FROM listing_batches
    QUALIFY batch_no = min(batch_no)
        OVER (PARTITION BY run_id, ns_ord, sent_continue, sent_apcontinue)
), linked AS MATERIALIZED (
    SELECT a.*, b.batch_no AS next_no
    FROM answers a
    LEFT JOIN answers b ON a.run_id = b.run_id AND a.ns_ord = b.ns_ord
        AND a.next_continue = b.sent_continue AND a.next_apcontinue = b.sent_apcontinue
), walked AS (
    SELECT *, [batch_no] AS seen FROM linked WHERE sent_continue IS NULL AND sent_apcontinue IS NULL
    UNION ALL
    SELECT l.*, list_append(w.seen, l.batch_no)
    FROM walked w
    JOIN linked l ON l.run_id = w.run_id AND l.ns_ord = w.ns_ord AND l.batch_no = w.next_no
    WHERE NOT list_contains(w.seen, l.batch_no)
)
SELECT run_id, ns_ord, len(seen) - 1 AS step, batch_no, namespace, entry_count AS entries, CASE
    WHEN fault IS NOT NULL THEN 'bad'
    WHEN NOT has_cursor THEN 'end'
    WHEN next_no IS NULL THEN 'unanswered'
    WHEN list_contains(seen, next_no) THEN 'loop'
END AS stop_reason
FROM walked
