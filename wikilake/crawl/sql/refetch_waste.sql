-- uses: page_projection
WITH marked AS (
    SELECT run_id, size, a.page_id IS NOT NULL
        OR row_number() OVER (PARTITION BY page_id, rev_id ORDER BY run_id, response_id) > 1
        AS known
    FROM page_projection
    JOIN (SELECT DISTINCT response_id, strlen(body) AS size FROM page_responses) USING (response_id)
    LEFT JOIN archive_pages a USING (page_id, rev_id)
)
SELECT run_id, count(*) AS downloads, sum(size)::BIGINT AS bytes,
    count(*) FILTER (known) AS repeats,
    coalesce(sum(size) FILTER (known), 0)::BIGINT AS repeat_bytes
FROM marked
GROUP BY run_id
