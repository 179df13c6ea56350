-- Every write of every run, numbered by seq within its run.
-- uses: listing_worklist, final_responses, page_projection
SELECT w.run_id, seq, p.* EXCLUDE (response_id, run_id) REPLACE (w.namespace AS namespace)
FROM listing_worklist w
JOIN final_responses USING (run_id, title)
JOIN page_projection p USING (response_id)
