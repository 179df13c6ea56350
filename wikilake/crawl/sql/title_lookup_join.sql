-- uses: listing_decode, final_responses, page_projection
SELECT e.run_id, ns_ord, batch_no, pos, e.title, response_id, status,
    coalesce(outcome, CASE WHEN e.title IS NULL THEN 'decode' ELSE 'transport' END) AS outcome,
    page_id AS fetched_page_id
FROM listing_decode e
LEFT JOIN final_responses USING (run_id, title)
LEFT JOIN page_projection USING (response_id)
