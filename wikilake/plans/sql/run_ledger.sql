-- uses: run_writes, run_failures, listing_worklist
WITH born AS (
    SELECT page_id, min(run_id) AS run_id FROM run_writes ANTI JOIN archive_pages USING (page_id)
    GROUP BY page_id
), counted AS (
    SELECT run_id,
        run_id IN (SELECT run_id FROM run_failures) AS failed,
        (SELECT count(*) FROM listing_worklist w WHERE w.run_id = r.run_id) AS entries,
        (SELECT count(*) FROM run_writes w WHERE w.run_id = r.run_id) AS writes,
        (SELECT count(DISTINCT page_id) FROM run_writes w WHERE w.run_id = r.run_id) AS written,
        (SELECT count(*) FROM born WHERE born.run_id = r.run_id) AS inserted,
        (SELECT count(*) FROM born WHERE born.run_id <= r.run_id) AS grown
    FROM crawl_runs r
)
SELECT run_id, failed, entries, entries - writes AS rejected, inserted,
    written - inserted AS updated, grown + (SELECT count(*) FROM archive_pages) AS archive_rows
FROM counted
