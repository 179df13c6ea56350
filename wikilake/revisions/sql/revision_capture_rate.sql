-- uses: page_histories
WITH captures AS (
    SELECT page_id, rev_id, true AS held FROM snapshot_pages WHERE text <> ''
    UNION SELECT page_id, rev_id, true FROM archive_pages WHERE text <> ''
    UNION SELECT page_id, rev_id, true FROM page_records WHERE text <> ''
), marked AS (
    SELECT page_id, held, number - max(CASE WHEN held THEN number ELSE 0 END)
        OVER (PARTITION BY page_id ORDER BY number) AS gap
    FROM page_histories LEFT JOIN captures USING (page_id, rev_id)
)
SELECT page_id, count(*) AS revisions, count(held) AS captured,
    count(held) / count(*) AS capture_rate, max(gap) AS longest_gap
FROM marked
GROUP BY page_id
