-- uses: page_links, current_pages
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT page_id, target AS template, target_page_id AS template_page_id
    FROM page_links
    WHERE kind = 'template'
), depends AS (
    SELECT *, true AS is_direct FROM calls
    UNION
    SELECT depends.page_id, calls.template, calls.template_page_id, false
    FROM depends JOIN calls ON calls.page_id = depends.template_page_id
), others AS (
    SELECT *, nullif(page_id, template_page_id) AS other FROM depends
)
SELECT template, template_page_id, count(DISTINCT other) FILTER (is_direct) AS direct_pages,
    count(DISTINCT other) AS total_pages,
    count(DISTINCT other) FILTER (is_article) AS total_articles
FROM others JOIN current_pages USING (page_id)
GROUP BY ALL
