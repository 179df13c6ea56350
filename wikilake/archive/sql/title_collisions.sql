SELECT page_id, namespace, title, count(*) OVER (PARTITION BY namespace, title) AS pages,
    first(page_id) OVER newest AS newest_page_id, page_id <> newest_page_id AS superseded,
    text = first(text) OVER newest AS same_text
FROM archive_pages
WINDOW newest AS (PARTITION BY namespace, title ORDER BY retrieved_at DESC, page_id DESC)
QUALIFY pages > 1
