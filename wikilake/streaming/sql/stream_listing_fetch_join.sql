-- uses: listing_batches, listing_decode, page_outcomes
SELECT e.run_id, ns_ord, batch_no, pos, e.title, count(response_id) AS answers,
    first(response_id ORDER BY r.fetched_at, response_id) FILTER (outcome = 'ok')
        AS first_ok_response_id,
    min(epoch_us(r.fetched_at) - epoch_us(b.fetched_at)) FILTER (outcome = 'ok') // 1000 AS wait_ms
FROM listing_decode e
JOIN listing_batches b USING (run_id, ns_ord, batch_no)
LEFT JOIN page_outcomes r ON r.run_id = e.run_id AND r.title = e.title
    AND epoch_us(r.fetched_at) - epoch_us(b.fetched_at) BETWEEN 0 AND 21600000000
WHERE e.title IS NOT NULL
GROUP BY ALL
