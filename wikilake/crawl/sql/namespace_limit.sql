-- uses: listing_decode, listing_cutoff
SELECT run_id, ns_ord, batch_no, pos, namespace, listed_page_id, title
FROM listing_decode JOIN listing_cutoff USING (run_id, ns_ord, batch_no, namespace)
WHERE pos < kept
