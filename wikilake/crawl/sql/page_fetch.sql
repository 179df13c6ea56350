-- uses: listing_decode, final_responses
SELECT run_id, title, count(*) AS listed, response_id, status, body,
    CASE WHEN response_id IS NULL THEN 'unanswered' ELSE error END AS error
FROM listing_decode LEFT JOIN final_responses USING (run_id, title)
WHERE title IS NOT NULL
GROUP BY ALL
