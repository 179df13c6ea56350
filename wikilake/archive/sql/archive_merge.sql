SELECT *, count(*) OVER page AS copies, count(DISTINCT text) OVER page AS distinct_texts
FROM (SELECT * FROM archive_pages UNION ALL BY NAME SELECT * FROM snapshot_pages)
WINDOW page AS (PARTITION BY page_id)
QUALIFY row_number() OVER (page ORDER BY retrieved_at DESC, snapshot_id DESC NULLS FIRST) = 1
