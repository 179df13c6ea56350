-- uses: page_histories
SELECT h.page_id,
    CASE WHEN a.page_id IS NULL THEN 'missing' WHEN held.number IS NULL THEN 'unknown'
        ELSE 'stale' END AS reason,
    a.rev_id AS archived_rev_id, arg_max(h.rev_id, h.number) AS latest_rev_id,
    count(*) AS revisions_behind, min(h.rev_time) AS behind_since
FROM page_histories h
LEFT JOIN archive_pages a ON a.page_id = h.page_id
LEFT JOIN page_histories held ON held.page_id = a.page_id AND held.rev_id = a.rev_id
WHERE h.number > coalesce(held.number, 0)
GROUP BY ALL
