-- uses: namespace_limit, run_failures
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY ns_ord, batch_no, pos) AS seq,
    ns_ord, namespace, listed_page_id, title
FROM namespace_limit LEFT JOIN run_failures USING (run_id)
WHERE failed_ns_ord IS NULL OR ns_ord < failed_ns_ord
