-- The runs with their defaults filled in.
SELECT * REPLACE (coalesce(namespaces, [0]) AS namespaces, coalesce(page_limit, 100) AS page_limit)
FROM crawl_runs
