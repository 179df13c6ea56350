-- uses: redirect_targets
WITH totals AS (
    SELECT ['model', 'namespace', NULL, 'all'][grouping(namespace, model) + 1] AS level,
        namespace, model AS content_model, count(*) AS pages, count(redirect) AS redirects,
        count(*) FILTER (text = '') AS empty_pages, sum(strlen(text))::BIGINT AS text_bytes,
        max(strlen(text)) AS largest_bytes, min(retrieved_at) AS oldest_retrieved_at
    FROM (SELECT *, coalesce(content_model, '') AS model FROM archive_pages)
    LEFT JOIN redirect_targets USING (page_id)
    GROUP BY ROLLUP (namespace, model)
)
SELECT level, totals.namespace, content_model, prefix,
    totals.* EXCLUDE (level, namespace, content_model)
FROM totals LEFT JOIN wiki_namespaces USING (namespace)
WHERE pages > 0
