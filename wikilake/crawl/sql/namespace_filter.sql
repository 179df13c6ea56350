-- uses: listing_decode, run_settings
SELECT run_id, ns_ord, batch_no, pos, namespace, listed_page_id, title
FROM listing_decode JOIN run_settings USING (run_id)
WHERE list_contains(namespaces, namespace)
