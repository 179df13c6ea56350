-- uses: covering_listings, listing_decode
WITH steps AS (
    SELECT *, lag(run_id) OVER (PARTITION BY namespace ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT namespace, run_id FROM covering_listings)
    QUALIFY previous_run_id IS NOT NULL
), listed AS (
    SELECT c.namespace, run_id, listed_page_id AS page_id, min(title) AS title
    FROM covering_listings c JOIN listing_decode USING (run_id, ns_ord)
    WHERE listed_page_id <> 0
    GROUP BY ALL
), earlier AS (
    SELECT s.*, page_id, title AS old_title
    FROM steps s JOIN listed l ON l.namespace = s.namespace AND l.run_id = s.previous_run_id
), later AS (
    SELECT steps.*, page_id, title AS new_title FROM steps JOIN listed USING (namespace, run_id)
)
SELECT namespace, run_id, page_id, previous_run_id,
    CASE WHEN old_title IS NULL THEN 'added' WHEN new_title IS NULL THEN 'removed'
        ELSE 'renamed' END AS change,
    old_title, new_title
FROM earlier FULL JOIN later USING (namespace, run_id, previous_run_id, page_id)
WHERE old_title IS DISTINCT FROM new_title
