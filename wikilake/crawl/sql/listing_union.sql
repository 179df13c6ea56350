-- uses: listing_decode
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY ns_ord, batch_no, pos) AS seq,
    ns_ord, namespace, listed_page_id, title
FROM listing_decode
