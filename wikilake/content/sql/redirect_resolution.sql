-- uses: current_pages
WITH RECURSIVE titles AS MATERIALIZED (
    SELECT page_id, title, redirect FROM current_pages
), followed AS (
    SELECT page_id, title, redirect AS target, redirect AS reached, [title] AS seen
    FROM titles
    WHERE redirect IS NOT NULL
    UNION ALL
    SELECT f.page_id, f.title, target, redirect, list_append(seen, reached)
    FROM followed f JOIN titles ON titles.title = reached
    WHERE redirect IS NOT NULL AND NOT list_contains(seen, reached)
)
SELECT f.page_id, f.title, target,
    CASE WHEN list_contains(seen, reached) THEN 'loop' WHEN titles.page_id IS NULL THEN 'broken'
        ELSE 'resolved' END AS state,
    CASE WHEN state <> 'loop' THEN len(seen) END AS hops,
    CASE WHEN state <> 'loop' THEN reached END AS final_title,
    CASE WHEN state = 'resolved' THEN titles.page_id END AS final_page_id
FROM followed f LEFT JOIN titles ON titles.title = reached
QUALIFY row_number() OVER (PARTITION BY f.page_id ORDER BY len(seen) DESC) = 1
