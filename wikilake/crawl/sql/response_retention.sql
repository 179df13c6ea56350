-- uses: page_projection
SELECT DISTINCT response_id, run_id, title, CASE
        WHEN run_id IN (SELECT DISTINCT run_id FROM page_responses ORDER BY run_id DESC LIMIT 2)
            THEN 'recent'
        WHEN response_id IN (
            SELECT last(response_id ORDER BY run_id, response_id)
            FROM page_projection GROUP BY page_id, rev_id
        ) THEN 'last_copy'
    END AS reason,
    strlen(body) AS body_bytes
FROM page_responses
WHERE reason IS NOT NULL
