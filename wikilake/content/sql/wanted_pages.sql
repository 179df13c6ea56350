-- uses: page_links, listing_decode
SELECT target AS title, count(DISTINCT page_id) AS referring_pages,
    sum(occurrences)::BIGINT AS occurrences, min(page_id) AS first_page_id,
    (SELECT max(run_id) FROM listing_decode e WHERE e.title = target) AS last_listed_run_id
FROM page_links
WHERE target_page_id IS NULL
GROUP BY target
