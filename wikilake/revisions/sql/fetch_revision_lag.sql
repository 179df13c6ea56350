SELECT record_id, r.page_id, r.rev_id, current_rev_id, rev_time AS current_since, CASE
    WHEN current_rev_id IS NULL OR r.rev_id = 0 THEN 'unknown'
    WHEN r.rev_id = current_rev_id THEN 'current'
    WHEN r.rev_id < current_rev_id THEN 'behind'
    ELSE 'ahead'
END AS verdict
FROM (SELECT DISTINCT * FROM page_records) r
ASOF LEFT JOIN (
    SELECT page_id, rev_time, max(rev_id) AS current_rev_id FROM page_revisions GROUP BY ALL
) e ON e.page_id = r.page_id AND e.rev_time <= r.fetched_at
