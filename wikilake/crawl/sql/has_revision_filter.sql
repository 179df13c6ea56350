-- uses: page_projection
SELECT DISTINCT response_id, r.run_id, r.title, page_id, rev_id
FROM page_responses r JOIN page_projection USING (response_id)
