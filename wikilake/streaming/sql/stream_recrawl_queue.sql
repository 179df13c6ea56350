WITH held AS (
    SELECT page_id, max(rev_id) AS highest
    FROM (SELECT * FROM page_records UNION ALL BY NAME SELECT * FROM archive_pages)
    GROUP BY page_id
)
SELECT page_id, coalesce(highest, 0) AS held_rev_id, max(rev_id) AS wanted_rev_id,
    count(DISTINCT rev_id) AS pending, min(rev_time) AS waiting_since
FROM page_revisions LEFT JOIN held USING (page_id)
WHERE rev_id > held_rev_id
GROUP BY ALL
