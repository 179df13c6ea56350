-- uses: page_links, current_pages
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT page_id FROM current_pages WHERE namespace = 0
), joins AS MATERIALIZED (
    SELECT unnest([page_id, target_page_id]) AS a, unnest([target_page_id, page_id]) AS b
    FROM page_links
    WHERE kind = 'link' AND page_id IN (FROM nodes) AND target_page_id IN (FROM nodes)
), labels (page_id, component_id) USING KEY (page_id) AS (
    SELECT page_id, page_id FROM nodes
    UNION ALL
    SELECT b, min(lowered.component_id)
    FROM labels lowered JOIN joins ON a = lowered.page_id
    JOIN recurring.labels held ON held.page_id = b
    WHERE lowered.component_id < held.component_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
