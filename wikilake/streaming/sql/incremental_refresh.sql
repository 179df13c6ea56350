-- uses: listing_decode, page_projection
WITH listed AS (
    SELECT run_id, title, last(namespace ORDER BY ns_ord, batch_no, pos) AS namespace
    FROM listing_decode
    GROUP BY run_id, title
), writes AS (
    SELECT p.* REPLACE (listed.namespace AS namespace)
    FROM listed JOIN page_responses USING (run_id, title) JOIN page_projection p USING (response_id)
)
SELECT * EXCLUDE (response_id, run_id)
FROM (SELECT * FROM writes UNION ALL BY NAME SELECT * FROM archive_pages)
QUALIFY row_number()
    OVER (PARTITION BY page_id ORDER BY run_id DESC NULLS LAST, response_id DESC) = 1
