-- uses: listing_decode, final_responses
SELECT run_id, ns_ord, batch_no, pos, namespace, listed_page_id, title,
    coalesce(outcome, CASE WHEN title IS NULL THEN 'decode' ELSE 'transport' END) AS reason,
    response_id, status, coalesce(error, api_code) AS detail
FROM listing_decode LEFT JOIN final_responses USING (run_id, title)
WHERE reason <> 'ok'
