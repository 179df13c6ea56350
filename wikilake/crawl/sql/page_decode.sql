-- uses: page_outcomes, page_projection
SELECT response_id, outcome, api_code, p.* EXCLUDE (response_id, run_id)
FROM page_outcomes LEFT JOIN page_projection p USING (response_id)
