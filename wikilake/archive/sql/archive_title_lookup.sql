SELECT request_id, page_id, rev_id, text, retrieved_at
FROM title_requests LEFT JOIN archive_pages USING (namespace, title)
WHERE NOT by_prefix
