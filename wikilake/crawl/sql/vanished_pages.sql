-- uses: covering_listings, listing_decode
WITH newest AS (
    SELECT * FROM covering_listings QUALIFY run_id = max(run_id) OVER (PARTITION BY namespace)
), live AS (
    SELECT listed_page_id, title FROM newest JOIN listing_decode USING (run_id, ns_ord)
    WHERE title IS NOT NULL
)
SELECT page_id, namespace, title, retrieved_at, run_id,
    (SELECT min(listed_page_id) FROM live WHERE live.title = a.title) AS successor_page_id
FROM archive_pages a JOIN (SELECT DISTINCT namespace, run_id FROM newest) USING (namespace)
WHERE page_id NOT IN (SELECT listed_page_id FROM live)
    AND title NOT IN (SELECT title FROM live WHERE listed_page_id = 0)
