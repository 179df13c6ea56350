SELECT request_id, count(page_id) AS matches,
    coalesce(list(page_id ORDER BY a.title, page_id) FILTER (page_id IS NOT NULL), [])[:10]
        AS first_page_ids,
    max(a.title) AS last_title
FROM title_requests r
LEFT JOIN archive_pages a ON a.namespace = r.namespace AND starts_with(a.title, r.title)
WHERE by_prefix
GROUP BY request_id
